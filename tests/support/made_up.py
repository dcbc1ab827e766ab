"""Small synthetic input tables covering edge cases. Much of the data is intentionally malformed."""

import gzip
import io
import json
import tarfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflink.schemas import TABLE_SCHEMAS
from tests.support import by_hand

NAMES_URI_PREFIX = "http://id.example/authorities/names/"
SUBJECTS_URI_PREFIX = "http://id.example/authorities/subjects/"
LEADER = "00000nam a2200000 i 4500"

REGISTRY = [
    dict(ord=precedence, prop=prop, source_label=prop.upper(), url_template=template)
    for precedence, prop, template in [
        (30, "p245", "http://terms.example/artist/$1"),
        (0, "wd", "https://facts.example/wiki/$1"),
        (1, "wp", "https://pedia.example/wiki/$1"),
        (8, "p214", "https://names.example/viaf/$1"),
        (12, "p244", "http://id.example/authorities/$1"),
        (14, "p212", "http://facts.example/books/$1"),
        (20, "p1014", "https://terms.example/term/$1?again=$1"),
        (40, "p496", "$1"),
        (41, "p2163", "http://fast.example/$1"),
        (50, "p0", "http://no-such-column.example/$1"),
    ]
]
RULES = [
    dict(
        step_no=step_no,
        rule_name=f"rule {priority}",
        priority=priority,
        verb=verb,
        tag=tag,
        code=code,
        match_text=match_text,
        new_text=new_text,
    )
    for step_no, (priority, verb, tag, code, match_text, new_text) in enumerate(
        [
            (1, "remove", "956", None, None, None),
            (2, "retag", "956", "u", "http://open.example", "856"),
            (3, "retag", "856", None, None, "956"),
            (1, "remove", "035", "a", "(CKB)", None),
            (1, "remove", "773", "w", "", None),
            (1, "replace", "650", "0", "(uri) ", ""),
            (1, "replace", "245", "a", ".", "$1\\"),
            (1, "replace", "245", "a", "a", "a"),
            (1, "replace", "245", "a", "", "never"),
            (1, "replace", "245", None, "a", "never"),
            (1, "replace", "245", "a", "a", None),
            (1, "retag", "245", None, None, None),
            (1, "remove", "245", "a", None, None),
            (1, "shout", "245", None, None, "999"),
            (0, "retag", "830", None, None, "830"),
            (0, "retag", "610", "a", "Ash", "650"),
            (0, "replace", "650", "a", "Ash", "Elm"),
        ]
    )
]

_LC_IDS = [f"n{number}" for number in range(25)] + [
    f"sh{number}" for number in range(45)
]
_HEADING_TEXTS = [
    "Ash, Ann",
    "Ash, Anne",
    "Birch  trees",
    "Zoë Oak",
    "Ox",
    "\U0001f332 Pine",
    "Yew (Vale)",
    "Fir & <Co>",
]
_TEXTS = [
    None,
    "",
    " ",
    "A title. /",
    "a  b\nc",
    "<&>\"'",
    "x\r\ty",
    "esc\x1bape",
    "\U0001f332",
    "\uffee",
    "]]>",
    "Zoe\u0308",
]
_ISBNS = [
    "0-306-40615-2",
    "9780306406157 (pbk.)",
    "080442957x",
    "0306406153",
    "9780306406158",
    "0306406152\n",
    "12",
    " 0306406152",
    "979-10-90636-07-1",
]
_ISSNS = ["0378-5955", "2434-561x", "0378-5954", "\u0660378-5955"]
_SYSTEM_NUMBERS = [
    "(OCoLC)ocm007",
    "(OCoLC)000",
    "(OCoLC)OCM7",
    "(OCoLC)7\n",
    "(CKB)1",
    *(f"(OCoLC){n}" for n in range(7, 40)),
]
_URLS = [
    "http://open.example/1",
    "http://open.example/2",
    "https://proxy.example/x",
    " http://open.example/1",
    "see http://x",
    "local",
    "http://open.example",
]
_OTHER_LINKS = [
    "http://names.example/viaf/sourceID/LC|n1",
    "https://www.names.example/viaf/LC|n2",
    "http://names.example/viaf/11",
    "https://names.example/viaf/12/",
    "http://names.example/viaf/13\n",
    "https://facts.example/wiki/Q9",
    "https://fast.example/1",
    "http://Fast.example/1",
    "http://a/b/c d",
    "(AUTH)n1",
    NAMES_URI_PREFIX,
    f"{NAMES_URI_PREFIX}n1 ",
    f"{SUBJECTS_URI_PREFIX}gf1",
    "https://sys.example/resolver/other/1",
    *(
        f"https://sys.example/resolver/wikidata{suffix}"
        for suffix in (
            "",
            "/lc/n1",
            "/lc/n99",
            "/lc",
            "/oclc/7",
            "/isbn/9780306406157",
            "/authorities/names/n3",
            "/viaf/LC|n1",
        )
    ),
]


def build_authority_uri(lc_id):
    return (SUBJECTS_URI_PREFIX if lc_id.startswith("s") else NAMES_URI_PREFIX) + lc_id


def field(tag, *subfields):
    """Build a datafield, e.g. ``field("650", "aTrees", "0http://...")``. Each subfield starts with its code."""
    return by_hand.new_field(
        tag, " ", *((subfield[0], subfield[1:]) for subfield in subfields)
    )


def make_linked_field(tag, lc_id, *subfields):
    return field(tag, *subfields, "0" + build_authority_uri(lc_id))


def record(bib_id, *fields, **columns):
    controlfields = [{"tag": "001", "value": f"{bib_id:04}"}]
    return (
        dict(
            bib_id=bib_id,
            source_file="a.xml",
            leader=LEADER,
            controlfields=controlfields,
            datafields=list(fields),
        )
        | columns
    )


def make_claim(value, rank="normal", datatype="external-id"):
    snak = {"datatype": datatype} | (
        {} if value is None else {"datavalue": {"value": value}}
    )
    return {"mainsnak": snak} | ({"rank": rank} if rank else {})


def dump(lines):
    texts = [
        line if isinstance(line, str) else json.dumps(line) + "," for line in lines
    ]
    return [
        dict(line_no=i, dump_file=f"dump{i // 50:03}.json", line_text=text)
        for i, text in enumerate(texts)
    ]


def _build_xml_element(name, content, prefix="", **attributes):
    attributes_xml = "".join(
        f" {key}={quoteattr(by_hand.legal(value))}"
        for key, value in attributes.items()
        if value is not None
    )
    return f"<{prefix}{name}{attributes_xml}>{content}</{prefix}{name}>"


def _escape_xml(value):
    return escape(by_hand.legal(value or ""), {"\r": "&#13;"})


def build_record_xml(row, prefix="", gap=""):
    row = by_hand.plain(row)
    elements = (
        []
        if row["leader"] is None
        else [_build_xml_element("leader", _escape_xml(row["leader"]), prefix)]
    )
    elements += [
        _build_xml_element(
            "controlfield", _escape_xml(item["value"]), prefix, tag=item["tag"]
        )
        for item in row["controlfields"]
    ]
    for item in row["datafields"]:
        subfields = (
            _build_xml_element(
                "subfield", _escape_xml(sub["value"]), prefix, code=sub["code"]
            )
            for sub in item.pop("subfields")
        )
        elements.append(
            _build_xml_element("datafield", gap.join(subfields), prefix, **item)
        )
    return _build_xml_element("record", gap.join(elements), prefix)


def build_collection_xml(records, prefix="", gap=""):
    namespace = {f"xmlns:{prefix}".rstrip(":"): "urn:marc"}
    body = gap.join(build_record_xml(row, prefix, gap) for row in records)
    return '<?xml version="1.0" encoding="UTF-8"?>' + _build_xml_element(
        "collection", body, prefix, **namespace
    )


def build_archive(members):
    """Build a tar.gz archive from a mapping of member names to text or bytes."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for name, content in members.items():
            data = content.encode() if isinstance(content, str) else content
            member = tarfile.TarInfo(name)
            member.size = len(data)
            tar.addfile(member, io.BytesIO(data))
    return gzip.compress(buffer.getvalue(), mtime=0)


def build_oai_record_xml(oai_id, datestamp, metadata=None):
    """Build an OAI-PMH record element, marked as deleted if ``metadata`` is None."""
    header_fields = {"identifier": oai_id, "datestamp": datestamp}
    header = "".join(
        _build_xml_element(name, value)
        for name, value in header_fields.items()
        if value is not None
    )
    if metadata is None:
        return _build_xml_element(
            "record", _build_xml_element("header", header, status="deleted")
        )
    return _build_xml_element(
        "record",
        _build_xml_element("header", header) + _build_xml_element("metadata", metadata),
    )


def build_oai_page_xml(entries, token=None, list_size=None):
    resumption = (
        ""
        if token is None
        else _build_xml_element("resumptionToken", token, completeListSize=list_size)
    )
    return _build_xml_element(
        "OAI-PMH",
        _build_xml_element("ListRecords", "\n    ".join([*entries, resumption])),
        xmlns="urn:oai",
    )


def _generate_heading(random):
    heading_text = random.choice(_HEADING_TEXTS)
    variants = [
        heading_text,
        heading_text + ".",
        heading_text + " ,",
        heading_text.upper(),
        heading_text[1:],
        heading_text + "xyz",
        heading_text.replace("ë", "e\u0308"),
        heading_text.replace(" ", "  "),
        "Alder",
        ".",
        None,
    ]
    subfields = [
        ("a", random.choice(variants[:3] * 3 + variants)),
        *random.sample(
            [("d", "1901-1950."), ("e", "editor"), ("a", "Ox")], random.randrange(2)
        ),
    ]
    for _ in range(random.choice([0, 1, 1, 2, 3, 5])):
        link = (
            build_authority_uri(random.choice(_LC_IDS[:8] * 6 + _LC_IDS))
            if random.random() < 0.5
            else random.choice(_OTHER_LINKS)
        )
        subfields.append(
            (
                "0",
                random.choice(
                    [link] * 6
                    + [f"(uri) {link}"] * 3
                    + [f"(uri) (uri) {link}", "", None]
                ),
            )
        )
    return by_hand.new_field(
        random.choice([*by_hand.HEADING_TAGS, "650", "651", "700", "655", None]),
        "1",
        *subfields,
    )


def _generate_field(random):
    tag, code, pool = random.choice(
        [
            ("020", "a", _ISBNS),
            ("022", "a", _ISSNS),
            ("024", "a", _URLS),
            ("035", "a", _SYSTEM_NUMBERS),
            ("035", "a", _SYSTEM_NUMBERS[:7]),
            (
                random.choice(["759", "760", "773", "787", "77", "77a"]),
                "w",
                _SYSTEM_NUMBERS[:12],
            ),
            (random.choice(["856", "956"]), "u", _URLS),
            ("245", "a", _TEXTS),
            ("245", "a", _TEXTS),
            (
                random.choice(["520", "", "24", "2450", "500\n", None]),
                random.choice(["a", "", None]),
                _TEXTS,
            ),
        ]
    )
    subfields = [
        (code, random.choice([*pool, *pool, None, ""]))
        for _ in range(random.choice([1, 1, 1, 2, 0]))
    ]
    base = by_hand.new_field(
        tag, random.choice([" "] * 9 + [None, "", "12", "\t", '"']), *subfields
    )
    return random.choice(
        [base] * 20
        + [
            None,
            base | {"subfields": None},
            base | {"subfields": [None, *base["subfields"]]},
        ]
    )


def _generate_record(random, bib_id, n_numbers=150):
    fields = [
        random.choice([_generate_heading, _generate_field])(random)
        for _ in range(random.randrange(10))
    ]
    controlfields = [
        {
            "tag": "001",
            "value": random.choice(
                [f"{random.randrange(n_numbers):04}"] * 12 + [None, ""]
            ),
        },
        {"tag": "005", "value": random.choice(["2020", "2021", "", None])},
        {
            "tag": "008",
            "value": random.choice(
                ["200101s1999    xx            000 0 eng d", "short"]
            ),
        },
        *random.sample(
            [None, {"tag": "001", "value": "second"}, {"tag": None, "value": " "}],
            random.randrange(2),
        ),
    ]
    return {
        "bib_id": bib_id,
        "source_file": random.choice(
            ["B.xml", "a.xml", "é.xml", *(f"f{number}.xml" for number in range(25))]
        ),
        "collection_code": random.choice(["MAIN", "MAIN", "MAIN", "RARE", "", None]),
        "suppressed": random.choice([False, False, None, False, True]),
        "leader": random.choice([LEADER] * 8 + [None, "", " " * 24]),
        "controlfields": random.choice([controlfields] * 15 + [None, []]),
        "datafields": random.choice([fields] * 25 + [None]),
    }


def _generate_authorities(random):
    def sample_ids(count):
        return [random.choice([*_LC_IDS[20:], "unknown", None]) for _ in range(count)]

    return [
        {
            "lc_id": lc_id,
            "tag": (
                "150"
                if lc_id.startswith("s")
                else random.choice(["100", "100", "110", "111", "130", "151"])
            ),
            "heading": random.choice(_HEADING_TEXTS),
            "dates": random.choice([None, "1901-1950", "1902-"]),
            "uri": random.choice([build_authority_uri(lc_id)] * 5 + ["(AUTH)n1"]),
            "variants": random.choice([None, [], ["Alder", None]]),
            "broader_ids": random.choice(
                [None, sample_ids(1), sample_ids(1), sample_ids(3), [lc_id]]
            ),
            "replaced_by": random.choice([None, *sample_ids(3)]),
        }
        for lc_id in _LC_IDS[1:]
    ]


_IDENTIFIERS = {
    "p244": [*_LC_IDS[:6], *_LC_IDS[1:50:2], "n1 "],
    "p214": ["11", "12", "0 1", *map(str, range(100, 200))],
    "p2163": ["1", *map(str, range(100, 200))],
    "p243": ["7", "007", "8"],
    "p212": [*_ISBNS, "978-0-306-40615-7"],
    "p957": _ISBNS,
    "p236": _ISSNS,
    "p245": ["5", "a\\b$1", " 5", "5%", "O'Hara é"],
    "p1014": ["6", "tab\t", "https://pasted.example/6"],
    "p496": ["bare", "http://fast.example/2", "HTTP://upper.example/"],
}


def _generate_lookup_row(random):
    row = {
        name: random.choice([random.choice(pool)] * 3 + [None, ""])
        for name, pool in _IDENTIFIERS.items()
    }
    return row | {
        "wd": f"Q{random.randrange(5, 70)}",
        "wp": random.choice([None, "", *_HEADING_TEXTS]),
    }


def _generate_entity(random):
    def make_claims(pool, datatype="external-id"):
        ranks = ["normal", "normal", "preferred", "deprecated", None]
        invalid_values = [None, "", 12, {"text": "x"}]
        return [
            make_claim(
                random.choice([random.choice(pool)] * 12 + invalid_values),
                random.choice(ranks),
                datatype,
            )
            for _ in range(random.choice([0, 1, 1, 1, 1, 3]))
        ]

    times = [
        {"time": text}
        for text in ("+1901-01-01", "-0044-03-15", "1950", "+99999999999-01-01", "soon")
    ]
    points = [
        (0, 179.95),
        (0.0, -179.95),
        (89.95, 10),
        (89.95, -170.0),
        (90, 0),
        (0.2, 180),
        (91, 0),
        ("0", "179.9"),
    ]
    statements = {
        name.upper(): make_claims(pool)
        for name, pool in _IDENTIFIERS.items()
        if random.random() < 0.7
    } | {
        "P569": make_claims(times, "time"),
        "P570": make_claims(times, "time"),
        "P625": make_claims(
            [{"latitude": lat, "longitude": lon} for lat, lon in points],
            "globe-coordinate",
        ),
        f"P{random.randrange(9000, 9004)}": make_claims(
            ["z"], random.choice(["external-id", "external-id", "string"])
        ),
    }
    entity = {
        "id": random.choice("QQQQQQQP") + str(random.randrange(80)),
        "labels": random.choice(
            [
                [],
                {"de": {"value": "Esche"}},
                {"en": {"value": random.choice(_HEADING_TEXTS)}},
            ]
        ),
        "descriptions": random.choice([[], {"en": {"value": 'a "tree"\n'}}]),
        "aliases": random.choice([[], {"en": [{"value": "Alder"}, {}]}]),
        "sitelinks": random.choice(
            [[], {"dewiki": {"title": "Esche"}}, {"enwiki": {"title": "O'Ash é"}}]
        ),
        "claims": random.choice([statements] * 12 + [[]]),
    }
    return entity | random.choice(
        [{}, {"lastrevid": 9}, {"lastrevid": 10}, {"lastrevid": 2**40}]
    )


def _generate_dump(random):
    malformed_lines = [
        '{"id":"Q1"',
        '{"id":"Q1","claims":{"P244":[{,',
        '{"id":"Q1"},,',
        '{"id":"Q1"}}',
        '{"id":"Q1"} x',
        "{'id':'Q1'}",
        '{"id":1}',
        '{"id":null}',
        '{"id":["Q1"]}',
        '[{"id":"Q1"}]',
        '"Q1"',
        "null",
        "{}",
        ",",
        "\t",
        '{"id":"Q1","skipped":[1,}',
        '{"id":"Q1"}, ',
    ]
    lines = [
        *(_generate_entity(random) for _ in range(110)),
        *malformed_lines,
        "",
        "  ",
    ]
    random.shuffle(lines)
    return dump(["[", *lines, ' {"id": "Q900", "claims": null}', "]"])


def _generate_xml_files(random):
    files = []
    for month in (
        date(2024, 1, 1),
        date(2024, 2, 1),
        date(2024, 4, 1),
        date(2024, 5, 1),
    ):
        for file_no in range(14):
            records = [
                _generate_record(Random(random.randrange(30)), 0, n_numbers=25)
                for _ in range(random.randrange(6))
            ]
            xml = build_collection_xml(
                records, random.choice(["", "m:"]), random.choice(["", "\n  "])
            )
            delay = timedelta(
                hours=random.choice([0, 1, 12, 13, 24, 900]),
                microseconds=random.choice([0, 0, 1, -1]),
            )
            files.append(
                {
                    "file_name": f"{random.choice('aB')}_{month}_{file_no}.xml",
                    "export_month": month,
                    "set_name": random.choice(["physical", "electronic"]),
                    "arrived_at": datetime(month.year, month.month, 1, tzinfo=UTC)
                    + delay,
                    "xml_text": random.choice(
                        [xml] * 25
                        + [
                            "",
                            xml[:-9],
                            xml + "junk",
                            xml.replace("collection", "list"),
                        ]
                    ),
                }
            )
    return [
        *files,
        files[0]
        | {
            "file_name": "only unreadable.xml",
            "export_month": date(2023, 12, 1),
            "xml_text": "",
        },
    ]


def _generate_archives(random):
    def generate_member():
        return build_collection_xml(
            [_generate_record(random, 0) for _ in range(random.randrange(1, 6))]
        )

    valid = build_archive({"a.xml": generate_member()})
    archives = [
        *(build_archive({"a.xml": generate_member()}) for _ in range(9)),
        *(
            valid,
            valid,
            valid[:-4],
            valid[:60],
            valid + b"junk",
            b"",
            b"not gzip",
            gzip.compress(b"not tar"),
        ),
        build_archive(
            {
                "b.xml": generate_member(),
                "notes.txt": "text",
                "deep/a.xml": generate_member(),
            }
        ),
        build_archive({"a.xml": generate_member(), "b.xml": generate_member()[:-3]}),
        build_archive({"a.xml": "<collection>é</collection>".encode("latin-1")}),
        build_archive({"a.xml": build_collection_xml([])}),
        build_archive({"a.XML": generate_member()}),
    ]
    metadata = dict(set_name="physical", arrived_at=datetime(2024, 5, 1, tzinfo=UTC))
    return [
        dict(file_name=f"sent {i}%.tar.gz", archive_bytes=content, **metadata)
        for i, content in enumerate(archives)
    ]


def _generate_oai_record(random, prefix):
    terms = [
        (
            random.choice(
                ["title", "creator", "subject", "description", "date", "type", "rights"]
            ),
            random.choice(_TEXTS),
        )
        for _ in range(4)
    ]
    terms.insert(2, ("identifier", random.choice(_URLS)))
    dc_xml = "".join(
        _build_xml_element(name, _escape_xml(value), "d:")
        for name, value in terms[: random.randrange(7)]
    )
    marc = _generate_record(random, 0)
    marc["datafields"] = [
        *(marc["datafields"] or []),
        field("024", "a" + random.choice(_URLS)),
    ]
    metadata = (
        build_record_xml(marc, gap="\n     ")
        if prefix == "marc"
        else _build_xml_element("dc", dc_xml, "d:", **{"xmlns:d": "urn:dc"})
    )
    oai_id = random.choice([f"oai:{random.randrange(12)}"] * 12 + [None, ""])
    return build_oai_record_xml(
        oai_id,
        random.choice(["2020", "2021", "2022"] * 4 + [None, ""]),
        random.choice([metadata] * 6 + [None, ""]),
    )


def _generate_oai_pages(random):
    pages = []
    for harvest_id in range(14):
        prefix, n_pages = random.choice(["marc", "marc", "oai_dc"]), random.choice(
            [1, 2, 3, 5, 9]
        )
        for page_no in sorted([*range(n_pages), random.randrange(n_pages)]):
            token = (
                f"t{page_no + 1}"
                if page_no < n_pages - 1
                else random.choice([None, "", "t1", "lost"])
            )
            entries = [
                _generate_oai_record(random, prefix)
                for _ in range(random.choice([2, 2, 2, 2, 0]))
            ]
            xml = build_oai_page_xml(
                entries,
                token,
                random.choice([str(2 * n_pages)] * 4 + [None, "many", "2.0"]),
            )
            pages.append(
                {
                    "page_id": 90 + len(pages),
                    "harvest_id": harvest_id,
                    "repository": ["repo.example", "../other repo", "third"][
                        harvest_id % 3
                    ],
                    "metadata_prefix": prefix,
                    "page_no": page_no,
                    "request_token": f"t{page_no}" if page_no else None,
                    "fetched_at": datetime(2024, 5, 1, tzinfo=UTC)
                    + timedelta(
                        seconds=150 * random.randrange(60),
                        microseconds=random.choice([0, 0, 1]),
                    ),
                    "xml_text": random.choice(
                        [xml] * 30 + [None, xml[:-5], "<OAI-PMH><error/></OAI-PMH>"]
                    ),
                }
            )
    return pages


def generate_tables(seed):
    """Generate all ten tables, sampling from small value pools to force a wide range of key collisions."""
    random = Random(seed)
    wide_records = [
        record(
            1000 + i, *(make_linked_field("650", lc_id) for lc_id in _LC_IDS[start:])
        )
        for i, start in enumerate([0, 0, 9, 30])
    ]
    holdings = [
        {
            "holding_id": 1000 - i,
            "bib_id": random.choice([random.randrange(220)] * 9 + [None, 3]),
            "kind": random.choice(
                ["physical", "physical", "electronic", "Physical", None]
            ),
            "location_code": random.choice(["STACK", "", None]),
            "call_number": random.choice(["QK1 <b>", "", None]),
        }
        for i in range(320)
    ]
    lookup = [_generate_lookup_row(random) for _ in range(90)] + [
        {"wd": "Q900", "wp": ""}
    ]
    return {
        "bib_records": [_generate_record(random, bib_id) for bib_id in range(-3, 200)]
        + wide_records,
        "holdings": holdings + holdings[::7],
        "authority_headings": _generate_authorities(random),
        "id_lookup": lookup + lookup[::9],
        "link_sources": REGISTRY,
        "norm_rules": RULES,
        "entity_dump": _generate_dump(random),
        "export_files": _generate_xml_files(random),
        "export_archives": _generate_archives(random),
        "oai_pages": _generate_oai_pages(random),
    }


def write_rows(path, name, rows):
    """Write dictionaries to a Parquet file using the named table's schema. Missing keys become nulls."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        ),
        path,
    )


def write_tables(data_dir, **tables):
    """Write the given tables to a data directory and return its path.

    ``link_sources`` and ``norm_rules`` default to ``REGISTRY`` and ``RULES``; other omitted tables are empty.
    """
    tables = {"link_sources": REGISTRY, "norm_rules": RULES} | tables
    for name in TABLE_SCHEMAS:
        write_rows(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
