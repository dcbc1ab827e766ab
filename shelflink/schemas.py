"""Explicit schemas for MARC records and input tables. Inference is avoided because "001" must stay a string."""

import re
from collections.abc import Iterable

SUBFIELDS_TYPE = "array<struct<code: string, value: string>>"
CONTROLFIELDS_TYPE = "array<struct<tag: string, value: string>>"
DATAFIELDS_TYPE = f"array<struct<tag: string, ind1: string, ind2: string, subfields: {SUBFIELDS_TYPE}>>"
RECORD_TYPE = f"struct<leader: string, controlfields: {CONTROLFIELDS_TYPE}, datafields: {DATAFIELDS_TYPE}>"

# Any DataFrame with these three columns can be used as a table of MARC records.
RECORD_COLUMNS = ("leader", "controlfields", "datafields")

# The identifier properties present in every lookup table, in column order.
PROPERTY_COLUMNS = tuple("""
    p1871 p1156 p1816 p724 p1669 p214 p1667 p402 p1960 p244 p345 p212 p3241
    p760 p2671 p1649 p243 p672 p846 p1014 p3123 p236 p727 p830 p1417 p1144
    p1157 p1184 p486 p2036 p245 p1566 p675 p1795 p1415 p957 p496 p1230 p2163
    """.split())
LOOKUP_COLUMNS = ("wd", "wp", "lcnum", *PROPERTY_COLUMNS)

# Lookup columns that get special handling in jobs.
LC_ID = "p244"
VIAF_ID = "p214"
FAST_ID = "p2163"
UNION_NUMBER = "p243"
ISBN_13 = "p212"
ISBN_10 = "p957"
ISSN = "p236"

TABLE_SCHEMAS = {
    "bib_records": (
        "bib_id bigint, source_file string, collection_code string, suppressed boolean, "
        f"leader string, controlfields {CONTROLFIELDS_TYPE}, datafields {DATAFIELDS_TYPE}"
    ),
    "holdings": "holding_id bigint, bib_id bigint, kind string, location_code string, call_number string",
    "authority_headings": (
        "lc_id string, tag string, heading string, dates string, uri string, "
        "variants array<string>, broader_ids array<string>, replaced_by string"
    ),
    "id_lookup": ", ".join(f"{name} string" for name in LOOKUP_COLUMNS),
    "link_sources": "ord bigint, prop string, source_label string, url_template string, space_as string",
    "norm_rules": (
        "step_no bigint, rule_name string, priority int, verb string, "
        "tag string, code string, match_text string, new_text string"
    ),
    "entity_dump": "line_no bigint, dump_file string, line_text string",
    "export_files": (
        "file_name string, export_month date, set_name string, arrived_at timestamp, xml_text string"
    ),
    "export_archives": "file_name string, set_name string, arrived_at timestamp, archive_bytes binary",
    "oai_pages": (
        "page_id bigint, harvest_id bigint, repository string, metadata_prefix string, "
        "page_no int, request_token string, fetched_at timestamp, xml_text string"
    ),
}


def lookup_columns(names: Iterable[str]) -> tuple[str, ...]:
    """Return the standard lookup columns, followed by any additional property columns in ``names``."""
    return tuple(
        dict.fromkeys(
            [
                *LOOKUP_COLUMNS,
                *(name for name in names if re.fullmatch("p[0-9]+", name)),
            ]
        )
    )
