"""campusflow: a layered PySpark warehouse for online-learning data.

Raw member, quiz and course-sales logs are typed, cleaned and masked into
clean tables (``sources``), joined into wide tables and reports (``plans``)
from reusable DataFrame operators (``operators``) and column expressions
(``functions``), with streaming variants of the hot loads (``streaming``).
``jobs`` holds the runnable entry points that read a folder of raw tables.
"""

__all__ = ["session"]
