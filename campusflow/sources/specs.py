"""Field specs of the raw logs that arrive as JSON lines.

Each spec lists the clean table's columns in order as ``(name, kind)`` pairs.
Kinds: ``text`` keeps the value's text; ``int0`` is an integer where missing,
null or empty gives 0 and other text NULL; ``id`` is a whole number or NULL;
``dec`` rounds half up to one decimal, NULL when missing; ``dec0`` does the
same with 0.0 when missing.  ``ALTERNATE_KEYS`` names misspelt keys some
senders use; the correct key wins when both are present.
"""

from __future__ import annotations


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for item in spec.split(","):
        item = item.strip()
        if not item:
            continue
        name, _, kind = item.partition(":")
        out.append((name, kind or "text"))
    return tuple(out)


LOOKUP_SPECS: dict[str, tuple[tuple[str, str], ...]] = {
    # Member lookups: one list per tenant, no day.
    "base_ad": _cols("adid:id, adname, dn"),
    "base_website": _cols("siteid:id, sitename, siteurl, delete, createtime, creator, dn"),
    "vip_level": _cols("vip_id:id, vip_level, start_time, end_time, last_modify_time, max_free,"
                       " min_free, next_level, operator, dn"),
    # Quiz dimensions: one snapshot per day and tenant.
    "qz_chapter": _cols("chapterid:int0, chapterlistid:int0, chaptername, sequence, showstatus,"
                        " creator, createtime, courseid:int0, chapternum, outchapterid, dt, dn"),
    "qz_chapter_list": _cols("chapterlistid:int0, chapterlistname, courseid:int0, chapterallnum,"
                             " sequence, status, creator, createtime, dt, dn"),
    "qz_point": _cols("pointid:int0, courseid:int0, pointname, pointyear, chapter, creator,"
                      " createtime, status, modifystatus, excisenum:int0, pointlistid:int0,"
                      " chapterid:int0, sequence, pointdescribe, pointlevel, typelist, score:dec,"
                      " thought, remid, pointnamelist, typelistids, pointlist, dt, dn"),
    "qz_point_question": _cols("pointid:int0, questionid:int0, questype, creator, createtime, dt, dn"),
    "qz_site_course": _cols("sitecourseid:int0, siteid:int0, courseid:int0, sitecoursename,"
                            " coursechapter, sequence, status, creator, createtime, helppaperstatus,"
                            " servertype, boardid:int0, showstatus, dt, dn"),
    "qz_course": _cols("courseid:int0, majorid:int0, coursename, coursechapter, sequence, isadvc,"
                       " creator, createtime, status, chapterlistid:int0, pointlistid:int0, dt, dn"),
    "qz_course_edusubject": _cols("courseeduid:int0, edusubjectid:int0, courseid:int0, creator,"
                                  " createtime, majorid:int0, dt, dn"),
    "qz_website": _cols("siteid:int0, sitename, domain, sequence, multicastserver, templateserver,"
                        " status, creator, createtime, multicastgateway, multicastport, dt, dn"),
    "qz_major": _cols("majorid:int0, businessid:int0, siteid:int0, majorname, shortname, status,"
                      " sequence, creator, createtime, column_sitetype, dt, dn"),
    "qz_business": _cols("businessid:int0, businessname, sequence, status, creator, createtime,"
                         " siteid:int0, dt, dn"),
    "qz_paper_view": _cols("paperviewid:int0, paperid:int0, paperviewname, paperparam, openstatus,"
                           " explainurl, iscontest, contesttime, conteststarttime, contestendtime,"
                           " contesttimelimit, dayiid:int0, status, creator, createtime,"
                           " paperviewcatid:int0, modifystatus, description, papertype, downurl,"
                           " paperuse, paperdifficult, testreport, paperuseshow, dt, dn"),
    "qz_center_paper": _cols("paperviewid:int0, centerid:int0, openstatus, sequence, creator,"
                             " createtime, dt, dn"),
    "qz_paper": _cols("paperid:int0, papercatid:int0, courseid:int0, paperyear, chapter, suitnum,"
                      " papername, status, creator, createtime, totalscore:dec, chapterid:int0,"
                      " chapterlistid:int0, dt, dn"),
    "qz_center": _cols("centerid:int0, centername, centeryear, centertype, openstatus, centerparam,"
                       " description, creator, createtime, sequence, provideuser, centerviewtype,"
                       " stage, dt, dn"),
    "qz_question": _cols("questionid:int0, parentid:int0, questypeid:int0, quesviewtype:int0,"
                         " content, answer, analysis, limitminute, score:dec0, splitscore:dec0,"
                         " status, optnum:int0, lecture, creator, createtime, modifystatus,"
                         " attanswer, questag, vanalysisaddr, difficulty, quesskill, vdeoaddr,"
                         " dt, dn"),
    "qz_question_type": _cols("quesviewtype:int0, viewtypename, questypeid:int0, description,"
                              " status, creator, createtime, papertypename, sequence, remark,"
                              " splitscoretype, dt, dn"),
}

# Misspelt keys some senders use in place of the correct one.
ALTERNATE_KEYS: dict[str, dict[str, str]] = {
    "qz_point": {"sequence": "sequece"},
    "qz_course": {"sequence": "sequnece"},
    "qz_major": {"column_sitetype": "columm_sitetype"},
}

QUIZ_DIMENSION_LOGS = tuple(name for name in LOOKUP_SPECS if name.startswith("qz_"))
