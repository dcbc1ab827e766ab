"""Pure-Python reference implementations of the record, document and entity rules, kept simple to verify."""

import copy
import gzip
import io
import json
import re
import tarfile
import zlib
from collections import defaultdict
from xml.etree import ElementTree

from shelflink.schemas import PROPERTY_COLUMNS, lookup_columns

HEADING_TAGS = "100 110 111 600 610 650 651 700 710 830".split()


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def first(items):
    return next(iter(items), None)


def plain(record):
    """Copy a record, replacing null lists with empty lists and null structs with structs of nulls."""

    def fill_nulls(items, *names):
        return [dict(item or dict.fromkeys(names)) for item in items or []]

    fields = fill_nulls(record["datafields"], "tag", "ind1", "ind2", "subfields")
    for field in fields:
        field["subfields"] = fill_nulls(field["subfields"], "code", "value")
    return {
        **record,
        "controlfields": fill_nulls(record["controlfields"], "tag", "value"),
        "datafields": fields,
    }


def field_lines(record):
    return [
        f"{field['tag'] or ''} {field['ind1'] or ''}{field['ind2'] or ''}"
        + "".join(
            f"${item['code'] or ''}{item['value'] or ''}" for item in field["subfields"]
        )
        for field in record["datafields"]
    ]


def text(record):
    control_lines = [
        f"{field['tag'] or ''} {field['value'] or ''}"
        for field in record["controlfields"]
    ]
    return "\n".join([record["leader"] or "", *control_lines, *field_lines(record)])


def legal(value):
    """Remove characters that are invalid in XML 1.0."""
    return value and re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]", "", value)


def control(record, tag="001"):
    return (
        first(
            field["value"] for field in record["controlfields"] if field["tag"] == tag
        )
        or None
    )


def values(field, code):
    return [item["value"] for item in field["subfields"] if item["code"] == code]


def record_values(record, tags, code):
    return [
        value
        for field in record["datafields"]
        if field["tag"] in tags
        for value in values(field, code)
    ]


def links(field):
    return [
        value.replace("(uri) ", "") for value in values(field, "0") if value is not None
    ]


def count_links(record):
    return sum(len(values(field, "0")) for field in record["datafields"])


def lc_id(field):
    for link in reversed(links(field)):
        if "authorities/subjects/s" in link:
            return link.partition("/subjects/")[2] or None
        if "authorities/names/" in link:
            return link.partition("/names/")[2] or None
    return None


def lc_ids(record, tags=None):
    identifiers = (
        lc_id(field)
        for field in record["datafields"]
        if tags is None or field["tag"] in tags
    )
    return [identifier for identifier in identifiers if identifier]


def host(url):
    match = re.match("(.{9}[^/]*)/", url or "", re.DOTALL)
    return match and match[1].replace("https://", "").replace("http://", "")


def heading_text(field):
    value = first(values(field, "a"))
    return value and value.rstrip(" ,.")


def heading_key(field):
    return field["tag"][-2:], heading_text(field)


def lookup_order(row):
    return len(row["wd"]), [
        (row[name] is None, row[name] or "") for name in lookup_columns(row)
    ]


def first_row_per_key(lookup, key_column):
    groups = group_by_key(lookup, lambda row: row[key_column])
    return {key: min(rows, key=lookup_order) for key, rows in groups.items() if key}


def source_links(row, registry):
    def get_identifier(source):
        space_replacement = source.get("space_as")
        return (row.get(source["prop"]) or "").replace(
            " ", "_" if space_replacement is None else space_replacement
        )

    sorted_sources = sorted(
        filter(get_identifier, registry), key=lambda source: source["ord"]
    )
    return [
        (source, source["url_template"].replace("$1", get_identifier(source)))
        for source in sorted_sources
    ]


def trace(field, lookup_by_lc_id, registry):
    """Return the field's original and appended subfields, each annotated with its enhancement outcome."""
    items = [
        {
            **item,
            "old": item["value"],
            "sub_pos": position,
            "source": None,
            "fate": None,
        }
        for position, item in enumerate(field["subfields"])
    ]
    candidate_links = []
    for item in items:
        if item["code"] == "0" and item["value"] is not None:
            item["value"] = item["value"].replace("(uri) ", "")
            if "resolver/wikidata" in item["value"]:
                item["fate"] = "resolver_dropped"
            else:
                item["fate"] = (
                    "prefix_removed" if item["value"] != item["old"] else None
                )
                candidate_links.append(item)
    placeholders = [
        item
        for item in candidate_links
        if re.search(r"/viaf/(sourceID/LC|LC\|)", item["value"])
    ]
    for source, url in source_links(lookup_by_lc_id.get(lc_id(field), {}), registry):
        if source["prop"] != "p214":
            items.append(
                dict(
                    code="0",
                    value=url,
                    old=None,
                    sub_pos=None,
                    source=source,
                    fate="added",
                )
            )
            candidate_links.append(items[-1])
        elif placeholders:
            placeholders[-1].update(value=url, fate="viaf_rewritten")
    first_link_by_host = {}
    for item in candidate_links:
        key = host(item["value"])
        if key is not None and first_link_by_host.setdefault(key, item) is not item:
            item.update(fate="host_dropped", winner=first_link_by_host[key])
    return items


def survives(item):
    return item["fate"] not in ("resolver_dropped", "host_dropped")


def enhance(record, lookup_by_lc_id, registry):
    fields = []
    for field in record["datafields"]:
        items = trace(field, lookup_by_lc_id, registry)
        fields.append(
            {
                **field,
                "lc_id": lc_id(field),
                "trace": items,
                "subfields": list(filter(survives, items)),
            }
        )
    n_before = count_links(record)
    n_after = count_links({"datafields": fields})
    unmatched_ids = [
        identifier for identifier in lc_ids(record) if identifier not in lookup_by_lc_id
    ]
    return dict(
        record,
        datafields=fields,
        n_before=n_before,
        n_after=n_after,
        changed=n_after > n_before,
        unmatched=unmatched_ids,
    )


def _apply_rule(rule, field):
    """Apply the rule to the field in place and return whether the field was affected."""
    code = rule["code"]
    match_text = rule["match_text"]
    new_text = rule["new_text"]
    target_subfields = [
        item
        for item in field["subfields"]
        if code is not None and item["code"] == code and item["value"] is not None
    ]
    if rule["verb"] == "replace" and match_text and new_text is not None:
        changed = (
            any(match_text in item["value"] for item in target_subfields)
            and match_text != new_text
        )
        for item in target_subfields:
            item["value"] = item["value"].replace(match_text, new_text)
        return changed
    if code is not None and (
        match_text is None
        or not any(item["value"].startswith(match_text) for item in target_subfields)
    ):
        return False
    if rule["verb"] == "retag" and new_text is not None:
        field["tag"] = new_text
        return True
    field["removed"] = rule["verb"] == "remove"
    return field["removed"]


def normalize(record, rules):
    fields = [
        dict(copy.deepcopy(field), origin=position)
        for position, field in enumerate(record["datafields"])
    ]
    applied_steps = []
    for rule in sorted(rules, key=lambda rule: (-rule["priority"], rule["step_no"])):
        applied_steps += [
            rule["step_no"]
            for field in fields
            if field["tag"] == rule["tag"] and _apply_rule(rule, field)
        ]
        fields = [field for field in fields if not field.get("removed")]
    return dict(
        record,
        datafields=fields,
        touches=applied_steps,
        n_removed=len(record["datafields"]) - len(fields),
    )


def new_field(tag, indicator, *pairs):
    subfields = [{"code": code, "value": value} for code, value in pairs]
    return {"tag": tag, "ind1": indicator, "ind2": indicator, "subfields": subfields}


def derive_links(record):
    identifiers = [
        first(values(field, "a")) or ""
        for field in record["datafields"]
        if field["tag"] == "024"
    ]
    link_fields = [
        new_field("856", None, ("u", identifier))
        for identifier in identifiers
        if "http" in identifier
    ]
    return dict(
        record, datafields=record["datafields"] + link_fields, n_added=len(link_fields)
    )


def validate_standard_number(tag, value):
    """Return the validation status and normalized form of an ISBN (020) or ISSN (022)."""
    number = (value or "").split(" ")[0].replace("-", "").replace("x", "X")
    if not re.fullmatch(
        "[0-9]{9}[0-9X]|[0-9]{13}" if tag == "020" else "[0-9]{7}[0-9X]", number
    ):
        return "bad_form", None
    digits = ["0123456789X".index(character) for character in number]
    if len(number) == 13:
        has_valid_checksum = (sum(digits[::2]) + 3 * sum(digits[1::2])) % 10 == 0
    else:
        has_valid_checksum = (
            sum(weight * digit for weight, digit in enumerate(reversed(digits), 1)) % 11
            == 0
        )
    if not has_valid_checksum:
        return "bad_check", None
    if len(number) == 10:
        return max(
            validate_standard_number(tag, f"978{number[:9]}{digit}")
            for digit in range(10)
        )
    return "valid", number


def valid_numbers(tag, candidates):
    return {validate_standard_number(tag, value)[1] for value in candidates} - {None}


def union_numbers(record):
    matches = (
        re.fullmatch(r"\(OCoLC\)[a-z]*([0-9]+)", value or "")
        for value in record_values(record, ["035"], "a")
    )
    return {match[1].lstrip("0") for match in matches if match} - {""}


def connected_components(keys_by_node):
    """Map each node to its connected component, treating nodes that share a key as adjacent."""
    pairs_by_key = group_by_key(
        ((key, node) for node, keys in keys_by_node.items() for key in keys),
        lambda pair: pair[0],
    )
    component_by_node = {}
    for start in keys_by_node:
        component, stack = set(), [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = component
                component.add(node)
                stack += [
                    neighbor
                    for key in keys_by_node[node]
                    for _, neighbor in pairs_by_key.pop(key, [])
                ]
    return component_by_node


def _parse_xml(xml):
    try:
        root = ElementTree.fromstring(
            xml.decode() if isinstance(xml, bytes) else xml or ""
        )
    except (ElementTree.ParseError, UnicodeDecodeError):
        return None
    for element in root.iter():
        element.tag = element.tag.split("}")[-1]
    return root


def _parse_record(element):
    return {
        "leader": element.findtext("leader"),
        "controlfields": [
            {"tag": field.get("tag"), "value": field.text}
            for field in element.findall("controlfield")
        ],
        "datafields": [
            {
                **{name: field.get(name) for name in ("tag", "ind1", "ind2")},
                "subfields": [
                    {"code": item.get("code"), "value": item.text or ""}
                    for item in field.findall("subfield")
                ],
            }
            for field in element.findall("datafield")
        ],
    }


def read_collection(xml):
    """Return the records in a MARCXML file, or None if it is unreadable."""
    root = _parse_xml(xml)
    return (
        None
        if root is None or root.tag != "collection"
        else [_parse_record(record) for record in root.findall("record")]
    )


def read_members(content):
    """Parse each XML member of an archive with ``read_collection``, or return None if the archive is corrupt."""
    try:
        with tarfile.open(
            fileobj=io.BytesIO(gzip.decompress(content)), mode="r:"
        ) as archive:
            members = [
                member
                for member in archive
                if member.isfile() and member.name.endswith(".xml")
            ]
            return [
                read_collection(archive.extractfile(member).read())
                for member in members
            ]
    except (OSError, EOFError, zlib.error, tarfile.TarError):
        return None


def read_archive(content):
    """Return all records in an archive, or None if it is unreadable."""
    members = read_members(content)
    return (
        None
        if not members or None in members
        else [record for member in members for record in member]
    )


def read_page(xml):
    """Return the entries, resumption token and list size of an OAI-PMH page, or None if it is unreadable."""
    root = _parse_xml(xml)
    list_records = None if root is None else root.find("ListRecords")
    if list_records is None:
        return None
    entries = [
        {
            "entry_pos": position,
            "oai_id": entry.findtext("header/identifier"),
            "datestamp": entry.findtext("header/datestamp"),
            "is_deleted": entry.find("header[@status='deleted']") is not None,
            "marc": first(map(_parse_record, entry.findall("metadata/record"))),
            "dc": first(
                [(term.tag, term.text or "") for term in terms]
                for terms in entry.findall("metadata/dc")
            ),
        }
        for position, entry in enumerate(list_records.findall("record"))
    ]
    size = first(
        token.get("completeListSize")
        for token in list_records.findall("resumptionToken")
    )
    return {
        "entries": entries,
        "token": list_records.findtext("resumptionToken"),
        "size": size,
    }


def read_entity(line):
    try:
        entity = json.loads(line.removesuffix(","))
    except ValueError:
        return None
    return (
        entity
        if isinstance(entity, dict) and isinstance(entity.get("id"), str)
        else None
    )


def get_nested(value, *path, kind=str):
    """Return the value at ``path`` in parsed JSON, or None if it is missing or not of type ``kind``."""
    try:
        for key in path:
            value = value[key]
    except (KeyError, IndexError, TypeError):
        return None
    return value if isinstance(value, kind) and not isinstance(value, bool) else None


def first_claim_value(entity, prop, *path, kind=str):
    return get_nested(
        entity, "claims", prop, 0, "mainsnak", "datavalue", "value", *path, kind=kind
    )


def lookup_row(item):
    row = {
        "wd": item["id"],
        "wp": get_nested(item, "sitelinks", "enwiki", "title"),
        "lcnum": None,
    }
    return row | {
        name: first_claim_value(item, name.upper()) for name in PROPERTY_COLUMNS
    }


def edit_distance(left, right):
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current = [i]
        for j, right_char in enumerate(right):
            current.append(
                min(
                    previous[j + 1] + 1,
                    current[j] + 1,
                    previous[j] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]
