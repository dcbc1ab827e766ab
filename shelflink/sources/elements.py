"""Helpers that convert XML elements to Python values for executor-side decoders. Namespaces are ignored.

Spark's ``from_xml`` is not a substitute: it drops whitespace-only values, keeps only the last text
segment of a value containing a comment or CDATA section, accepts any root and any trailing text, and loses the
order of differently named siblings.
"""

from collections.abc import Collection
from dataclasses import dataclass
from xml.etree.ElementTree import Element


@dataclass(frozen=True)
class FieldSelection:
    """The datafield ``tags`` and subfield ``codes`` to decode; None selects all.

    Spark cannot push column pruning into a decoder, so jobs use this to skip the fields they do not need.
    """

    tags: Collection[str] | None = None
    codes: Collection[str] | None = None


ALL_FIELDS = FieldSelection()
NO_FIELDS = FieldSelection(tags=())
ONLY_LINKS = FieldSelection(codes=("0",))


def local_name(name: str) -> str:
    return name.rpartition("}")[2]


def children(parent: Element | list[Element] | None, name: str) -> list[Element]:
    if parent is None:
        return []
    namespaced_suffix = "}" + name
    return [
        element
        for element in parent
        if element.tag == name or element.tag.endswith(namespaced_suffix)
    ]


def find_child(parent: Element | None, name: str) -> Element | None:
    matches = children(parent, name)
    return matches[0] if matches else None


def text(element: Element | None) -> str | None:
    """Return all text inside the element, preserving whitespace."""
    if element is None:
        return None
    return "".join(element.itertext()) if len(element) else element.text or ""


def get_attribute(element: Element | None, name: str) -> str | None:
    if element is None:
        return None
    value = element.get(name)
    if value is None:
        return next(
            (
                attr_value
                for attr_name, attr_value in element.items()
                if local_name(attr_name) == name
            ),
            None,
        )
    return value


def parse_marc_record(record: Element, wanted: FieldSelection) -> tuple:
    """Parse a ``record`` element into a tuple matching ``schemas.RECORD_TYPE``."""
    controlfields = [
        (get_attribute(field, "tag"), text(field))
        for field in children(record, "controlfield")
    ]
    fields = _filter_by_attribute(children(record, "datafield"), "tag", wanted.tags)
    return (
        text(find_child(record, "leader")),
        controlfields,
        [_parse_datafield(field, wanted.codes) for field in fields],
    )


def _filter_by_attribute(
    elements: list[Element], name: str, values: Collection[str] | None
) -> list[Element]:
    return (
        elements
        if values is None
        else [element for element in elements if get_attribute(element, name) in values]
    )


def _parse_datafield(field: Element, codes: Collection[str] | None) -> tuple:
    subfields = [
        (get_attribute(item, "code"), text(item))
        for item in _filter_by_attribute(children(field, "subfield"), "code", codes)
    ]
    return (
        get_attribute(field, "tag"),
        get_attribute(field, "ind1"),
        get_attribute(field, "ind2"),
        subfields,
    )
