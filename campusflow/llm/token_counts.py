"""Exact token counts by a byte-pair tokenizer compiled to a finite-state transducer.

A greedy merge tokenizer gives a text the one token sequence in which every two
neighbours stay as they are when tokenized together.  So the last token of each prefix
follows from the last tokens of shorter prefixes, and only those matter from which a token
may still be growing.  They are the state; reading a character moves to another state
and changes the number of tokens by a fixed amount, which the transition keeps.  States and transitions
are made when first needed.

No token goes on past a word, so texts are cut anywhere into chunks.  A chunk's state map is
what it reads before its first word start (which depends on the state it is entered in), the
tokens of what follows, and the state it ends in; maps compose pairwise, in any grouping.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.llm.words import blocks

MARK = "\u2581"
CHUNK = 1 << 15
MOST_KEPT = 300_000


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """The tokens of a short text: again and again the neighbours with the best joint token merge, leftmost first."""
    parts, score = list(text), scores.get
    while True:
        best, at = None, 0
        for i in range(len(parts) - 1):
            found = score(parts[i] + parts[i + 1])
            if found is not None and (best is None or found > best):
                best, at = found, i
        if best is None:
            return parts
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


class Transducer:
    """States, transitions and the counts they emit, for one vocabulary of (piece, score)."""

    def __init__(self, scores: dict[str, float]):
        if any(MARK in piece.lstrip(MARK) for piece in scores):
            raise ValueError("the vocabulary has tokens that go on past a word")
        self.scores = scores
        self.grows = {piece[:i] for piece in scores for i in range(len(piece))}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, int] = {}
        self.older: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        """Forget the states, but no words; states are made again when needed."""
        start = (("", "", 0),)
        self.states, self.numbers, self.moves = [start], {start: 0}, [{}]

    def stay(self, left: str, right: str) -> bool:
        """Whether two tokens side by side are tokenized as just these."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > MOST_KEPT:
                self.pairs.clear()
            known = self.pairs[left, right] = merged(left + right, self.scores) == [x for x in (left, right) if x]
        return known

    def move(self, state: int, char: str) -> tuple[int, int]:
        """A transition not made so far: the next state, and by how much the number of tokens changes."""
        growing = [(began + char, last, count) for began, last, count in self.states[state]]
        for token, last, count in growing:  # longest first; just one fits
            if (token in self.scores or len(token) == 1) and self.stay(last, token):
                break
        change = count + (1 if token in self.scores else len(token.encode()))
        then = tuple((t, last, n - change) for t, last, n in growing if t in self.grows) + (("", token, 0),)
        number = self.numbers.setdefault(then, len(self.states))
        if number == len(self.states):
            self.states.append(then)
            self.moves.append({})
        self.moves[state][char] = number, change
        return number, change

    def run(self, state: int, text: str) -> tuple[int, int]:
        """The state after ``text`` and the tokens it adds."""
        total, moves = 0, self.moves
        for char in text:
            state, change = moves[state].get(char) or self.move(state, char)
            total += change
        return state, total

    def word(self, text: str) -> int:
        """The tokens of a whole word: the transitions of frequent words are kept as one.

        When as many words are held as may be, those not seen since the last time are dropped.
        """
        known = self.words.get(text)
        if known is None:
            known = self.older.get(text) or self.run(0, text)[1]
            if len(text) <= 64:
                if len(self.words) >= MOST_KEPT:
                    self.words, self.older = {}, self.words
                self.words[text] = known
        return known


WORD_START = re.compile(f"(?<!{MARK}){MARK}")
WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


class StateMap:
    """What a chunk does to any state: ``head`` is read from it; from the first word start on, all is known."""

    def __init__(self, transducer: Transducer, chunk: str, begins: bool):
        cut = 0 if begins else next((m.start() for m in WORD_START.finditer(chunk, 1)), len(chunk))
        self.head, self.count, self.end = chunk[:cut], 0, None
        words = WORDS.findall(chunk, cut)
        if words:
            self.count = sum(map(transducer.word, words[:-1]))
            self.end, last = transducer.run(0, words[-1])
            self.count += last

    def then(self, other: StateMap, transducer: Transducer) -> StateMap:
        """The map of this chunk followed by another."""
        both = object.__new__(StateMap)
        if self.end is None:
            both.head, both.count, both.end = self.head + other.head, other.count, other.end
            return both
        end, count = transducer.run(self.end, other.head)
        both.head, both.count, both.end = self.head, self.count + count + other.count, end if other.end is None else other.end
        return both


def count_tokens(transducer: Transducer, text: str, chunk: int = CHUNK) -> int:
    """The tokens of a whole text, chunk by chunk."""
    if not text:
        return 0
    if len(transducer.states) > MOST_KEPT:
        transducer.clear()
    text = MARK + text.replace(" ", MARK)
    # a mark behind another mark starts no word, nor does a chunk's first character unless it is the text's
    maps = [StateMap(transducer, text[i:i + chunk], i == 0) for i in range(0, len(text), chunk)]
    while len(maps) > 1:
        maps = [maps[i].then(maps[i + 1], transducer) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    return maps[0].count


@lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    """The transducer of a serialized SentencePiece BPE model with byte fallback."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    read = proto.ModelProto.FromString(model)
    rules = read.normalizer_spec
    if read.trainer_spec.model_type != 2 or not read.trainer_spec.byte_fallback or rules.precompiled_charsmap \
            or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces:
        raise ValueError("only byte-pair models with byte fallback that leave texts as they are can be compiled")
    return Transducer({p.piece: p.score for p in read.pieces if p.type == 1})


def with_token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text; null counts as empty, repeated rows stay.

    ``model_path`` is read once, where the session starts, and its content travels with the task.
    """
    with open(model_path, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model.value)
        for batch in blocks(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array([count_tokens(transducer, t) for t in texts], pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([documents.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return documents.select("doc_id", "text").mapInArrow(work, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes, tokens and whether a context of ``limit`` tokens is exceeded, for every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = with_token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
