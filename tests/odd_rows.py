"""Synthetic edge-case rows for each dataset, covering the extremes its schema allows."""

import json
from datetime import datetime

from tests.support import make_answer, make_question

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    "NA",
    "null",
    "a,b",
    '"',
    'say ""hi""',
    "back\\",
    'back\\"slash',
    "two\nlines",
    "cr\rinside",
    "crlf\r\n\r\nend\r",
    '\r"\n\r\r\n\n',
    "#comment",
    "\x00",
    "\ufeffmarked",
    "ñ丹🙂\u2028\x85",
    "long, " * 5_000,
]
_SCORES = [
    None,
    "",
    "NA",
    "NaN",
    "9pts",
    "2,400",
    "3d",
    "0x1A",
    "٣",
    "-0",
    "+3",
    "4.",
    ".25",
    "1e1",
    "\t2\n",
    "\x0b7",
]
_DATES = [
    None,
    "",
    "NA",
    "03/14/2018",
    "2018",
    "2018\n",
    "2018-02-30T00:00:00Z",
    "2018-03-11T02:30:00Z",
    "2018-03-11 02:30:00",
    " 2018-03-11T02:30:00Z",
    "2021-01-01T00:00:00Z",
]
_OWNERS = [None, "", "NA", " 7", "7", "7.0", "é", "🙂", "～"]

_ANSWERS = [
    *(
        make_answer(100 + i, "7", score=score, parent=1)
        for i, score in enumerate(_SCORES)
    ),
    *(make_answer(200 + i, "8", date, "2", parent=2) for i, date in enumerate(_DATES)),
    *(
        make_answer(300 + i, owner, score="5", parent=3)
        for i, owner in enumerate(_OWNERS)
    ),
    *(
        make_answer(400 + i, "9", parent=1, body=body)
        for i, body in enumerate(EDGE_CASE_TEXTS)
    ),
    *[make_answer(1, "7", "2019-01-02T00:00:00Z", "4", parent=1)] * 3,
    make_answer(2, "7", "2019-01-02T00:00:01Z", "1", parent=1),
    make_answer(
        2, "10", "2019-01-02T00:00:01Z", "6", parent=2, landed="2020-03-08T02:30:00.5"
    ),
    make_answer(3, "11", score="6", parent=99),
    make_answer(3, None, None, None, parent=None, landed="2020-08-01", body=None),
    make_answer(
        4, "7", "2017-12-31T23:59:59Z", "-3", parent=1, landed="2017-12-31T23:59:58.5"
    ),
    make_answer(5, "7", "2020-05-01T00:00:00Z", "8", parent=4, landed="2020-07-01"),
    make_answer(-(2**63), "12", score="10", parent=1),
    make_answer(2**63 - 1, "12", score="10", parent=99),
]
_QUESTIONS = [
    *[make_question(1, "8", score="3")] * 2,
    make_question(
        2,
        "7",
        "2018-03-11T01:59:59Z",
        "NA",
        closed="2018-04-01T00:00:00Z",
        landed="2018-03-12",
    ),
    make_question(
        2, "13", "2018-03-11T01:59:59Z", "2", closed="NA", landed="2020-02-01"
    ),
    make_question(3, "20", None, "1"),
    make_question(4, None, score="9"),
    make_question(5, "lonely", "03/14/2018", "9pts"),
    *(
        make_question(400 + i, "NA", text=(text, text))
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
]
_TAGS = [
    (1, "a"),
    (1, " A "),
    (1, "b"),
    (1, "É"),
    (2, "a"),
    (2, "b"),
    (2, "\tb"),
    (3, "é"),
    (3, "a"),
    (3, None),
]


def _build_fields_json(*field_specs: str) -> str:
    return json.dumps(
        [dict(zip(("name", "type", "mode"), spec.split())) for spec in field_specs]
    )


_MANIFEST = [
    (
        "Answers",
        "posts",
        _build_fields_json(
            "Id INTEGER REQUIRED",
            "OwnerUserId STRING",
            "CreationDate STRING",
            "ParentId INTEGER NULLABLE",
            "Score STRING",
            "Body STRING",
        ),
    ),
    (
        "Questions",
        "posts",
        _build_fields_json(
            "Id INTEGER REQUIRED",
            *(
                f"{name} STRING"
                for name in (
                    "OwnerUserId",
                    "CreationDate",
                    "ClosedDate",
                    "Score",
                    "Title",
                    "Body",
                )
            ),
        ),
    ),
    ("Tags", "posts", _build_fields_json("QuestionId INTEGER REQUIRED", "Tag STRING")),
    (
        "Members",
        "accounts",
        _build_fields_json(
            "UserId INTEGER REQUIRED",
            "DisplayName STRING REQUIRED",
            "Rating FLOAT",
            "Credit NUMERIC",
            "IsActive BOOLEAN",
            "JoinDate DATE",
            "LastSeen TIMESTAMP",
        ),
    ),
]
_INVALID_MEMBER_LINES = [
    "9223372036854775808,x,,,,,",
    " 1,x,,,,,",
    '"",x,,,,,',
    ",,,,,,",
    "1,,oops,,,,",
    "1,x,NaN,,,,",
    "1,x,,1e3,,,",
    "1,x,,0.0000000001,,,",
    f"1,x,,{'9' * 30},,,",
    "1,x,,,yes,,",
    "1,x,,,,2019-02-29,",
    "1,x,,,,2019-2-1,",
    "1,x,,,,,2019-01-01T25:00:00Z",
    "1,x,,,,,2019-01-01 00:00:00",
]
_UPLOADS = [
    ("empty.csv", "Tags", ""),
    ("header only.csv", "Tags", '\ufeff"questionid",TAG\r\n'),
    ("a/widths.csv", "Tags", 'Tag, QuestionId,More\n1\n\r\n2,b,\n3,"c\n\nc"\n4,"cut\n'),
    (
        "_a/sound.csv",
        "Answers",
        'Id\r\n+1,"",NA,,"5","x\r\ny\r""\\"\r\n\r\n1,,,"-7",,\n1,,,"-7",,',
    ),
    ("a/faulty.csv", "Answers", "h\n1,,,,,sound\n,,,,,no id\n"),
    ("q/sound.csv", "Questions", 'h\n1,u,,,2,"a, title",ñ\n'),
    ("q/cut.csv", "Questions", 'h\n1,u,,,2,t,b\n2,u,,,2,t,"b'),
    (
        "m/sound.csv",
        "Members",
        'h\n007,"",-1.5E-3,.000000001,tRuE,2020-02-29,2018-03-11T02:30:00Z\n1,x,,,,,\n',
    ),
    ("m/unfit.csv", "Members", "\n".join(["h", *_INVALID_MEMBER_LINES])),
    ("undeclared.csv", "Other", "h\n1\n"),
]


def _build_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, 10 * i - 5, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ][::-1]


_NAME_HEADER = "state,gender,year,name,number,created_date"
_NAME_LINES = {
    "names-1.csv": [
        "XX,F,1999,Header,1,01/01/2020",
        "XX,F,1999,Header,1,01/01/2020",
        _NAME_HEADER,
        '"TX","M",1950,"Sam",12,01/02/2016\r',
        'NY,F,1980,"Ann, Marie",7,03/04/2016',
        'NY,F,1980,"open,7,03/04/2016',
        "CA,M,1999",
        "WA,,2001,,,",
        "OR,F\r\r",
        "",
        "\r",
        ",F,0000,Zero,0,02/30/2020",
        "KS,M,1950,Sam,999999999,1/2/2016",
        "KS,F,1950,sam\rx,1234567890,",
    ],
    "names-2.csv": ["", "KS,F,1950,Sam,3,"],
    "names-3.csv": [_NAME_HEADER],
    "names-4.CSV": [_NAME_HEADER, "KS,F,1950,Ñu,3,12/31/2019"],
    "old/names-5.csv": [_NAME_HEADER, "KS,F,1950,Old,3,12/31/2019"],
}
_PEOPLE = [
    "Lima,Ana,31,red,latte",
    " Lima ,Ana,031,red, LATTE \r",
    "Lima,Bo,1234,red,tea,extra",
    "Ñuñoa,Eva",
    "Cali,,22,,",
    '"La Paz, BO",Max\t\\,a\rb',
    "",
]
_SCRIPT = [
    "index,season,episode,name,actor,line",
    "0,1,1,A,Kim,Wait,  what? \r",
    "1, 01 ,+1\r",
    "2,1.0,1,A,Al,x",
    "",
]
_SCRIPTS = {
    "A/Rick.csv": _SCRIPT[:2],
    "Brick.csv": _SCRIPT[:1],
    "Rick [1]*.csv": _SCRIPT,
    "Rick2.csv": ["9,1,1,,,"],
}

_MESSAGES = [
    *[(1, datetime(2020, 3, 8, 2, 30), "Lima,Ana,31,red,latte")] * 3,
    (2, datetime(2020, 3, 8, 3), "Lima,Ana,31,red,latte"),
    (3, datetime(2020, 4, 5, 2, 59, 59, 999_999), ""),
    (4, datetime(2020, 4, 5, 3, 59, 59), 'from "elsewhere",ñ'),
    (5, datetime(2020, 4, 5, 4), "Cali,,22,,"),
]
BUCKET_OBJECTS = {
    "data/a.csv": b"loses",
    "data2/a.csv": b"wins",
    "data/_empty.csv": b"",
    "data/año 1%20.csv.bak": b"a\xf1o",
    "data/packed.csv.gz": b"\x1f\x8b\x08not really",
    "data/parts.csv/chunk-0": b"0",
    "data/parts.csv/chunk-1": b"\xef\xbb\xbf1\r\n",
    "data/same.csv": b"\xed\xa0\x80",
    "data/UPPER.CSV": b"x",
    "data/archive/deep/deeper/b.csv": b"x",
    "data_c.csv": b"x",
    "logs/d.csv": b"x",
}
REMOTE_FILES = {
    "a.csv": b"WINS",
    "packed.csv.gz": b"\x1f",
    "parts.csv": b"",
    "same.csv": b"\xed\xa0\x80",
    "other": b"?",
}

EDGE_CASE_DATASETS = {
    "answers": _ANSWERS,
    "questions": _QUESTIONS,
    "question_tags": [*_TAGS, (4, ""), (99, "a"), (99, "b"), (98, None)],
    "load_manifest": _MANIFEST,
    "csv_uploads": _UPLOADS,
    "name_lines": _build_line_rows(_NAME_LINES),
    "people_lines": _build_line_rows(
        {"people-1.csv": _PEOPLE, "more/people-2.csv": _PEOPLE[-2:]}
    ),
    "script_lines": _build_line_rows(_SCRIPTS),
    "topic_messages": _MESSAGES,
    "bucket_objects": [
        (name, datetime(2020, 4, 1), content)
        for name, content in BUCKET_OBJECTS.items()
    ],
    "remote_files": list(REMOTE_FILES.items()),
}
