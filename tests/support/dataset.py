"""Load a data directory into plain Python objects and compute reference results shared across tests."""

import os
from functools import cached_property
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import by_hand


def sample_folder(name: str) -> Path:
    """Return the path to a sample data directory, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


class Dataset:
    def __init__(self, data_dir):
        self.folder = str(data_dir)
        self.records = [by_hand.plain(record) for record in self._rows("bib_records")]
        self.holdings = self._rows("holdings")
        self.authorities = self._rows("authority_headings")
        self.lookup = self._rows("id_lookup")
        self.registry = self._rows("link_sources")
        self.rules = self._rows("norm_rules")
        self.lines = sorted(self._rows("entity_dump"), key=lambda line: line["line_no"])
        self.files = [
            dict(row, records=by_hand.read_collection(row["xml_text"]))
            for row in self._rows("export_files")
        ]
        self.archives = [
            dict(row, records=by_hand.read_archive(row["archive_bytes"]))
            for row in self._rows("export_archives")
        ]
        self.pages = [
            dict(row, content=by_hand.read_page(row["xml_text"]))
            for row in self._rows("oai_pages")
        ]

    def _rows(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    @cached_property
    def fields(self):
        """A (record, position, field) tuple for every datafield in the catalog."""
        return [
            (record, pos, field)
            for record in self.records
            for pos, field in enumerate(record["datafields"])
        ]

    @cached_property
    def headings(self):
        return [
            (record, pos, field)
            for record, pos, field in self.fields
            if field["tag"] in by_hand.HEADING_TAGS
        ]

    @cached_property
    def namesakes(self):
        """Authority records grouped by ``by_hand.heading_key``."""
        return by_hand.group_by_key(
            self.authorities, lambda row: (row["tag"][-2:], row["heading"])
        )

    @cached_property
    def chosen(self):
        return by_hand.first_row_per_key(self.lookup, "p244")

    def enhance(self, record, lookup_by_id=None):
        return by_hand.enhance(
            record, self.chosen if lookup_by_id is None else lookup_by_id, self.registry
        )

    @cached_property
    def enhanced(self):
        return [self.enhance(record) for record in self.records]

    @cached_property
    def copies(self):
        """Holdings grouped by ``bib_id``, deduplicated and sorted by ``holding_id``."""
        by_id = {holding["holding_id"]: holding for holding in self.holdings}
        return by_hand.group_by_key(
            (by_id[key] for key in sorted(by_id)), lambda holding: holding["bib_id"]
        )

    def set_names(self, record):
        kinds = {holding["kind"] for holding in self.copies.get(record["bib_id"], [])}
        return set() if record["suppressed"] else kinds & {"physical", "electronic"}

    @cached_property
    def item_lines(self):
        entities = (
            (line["line_no"], by_hand.read_entity(line["line_text"]))
            for line in self.lines
        )
        return [
            dict(entity, line_no=line_no)
            for line_no, entity in entities
            if entity and "Q" in entity["id"]
        ]

    @cached_property
    def items(self):
        """The latest revision of each item, keyed by item ID."""
        revisions = sorted(
            self.item_lines,
            key=lambda item: (item.get("lastrevid", float("-inf")), item["line_no"]),
        )
        return {item["id"]: item for item in revisions}

    @cached_property
    def rebuilt_chosen(self):
        return by_hand.first_row_per_key(
            map(by_hand.lookup_row, self.item_lines), "p244"
        )

    @cached_property
    def exported(self):
        """Records from the parseable export files, each with its ``file`` and ``position``."""
        return [
            dict(record, file=file, position=position)
            for file in self.files
            for position, record in enumerate(file["records"] or [])
        ]

    @cached_property
    def entries(self):
        """Entries from the parseable OAI-PMH pages, each merged with its page's columns."""
        return [
            page | entry
            for page in self.pages
            if page["content"]
            for entry in page["content"]["entries"]
        ]

    @cached_property
    def harvested(self):
        """Harvested MARC records, with indentation removed and derived web links added."""
        records = []
        for page in sorted(
            self.pages, key=lambda page: (page["page_no"], page["page_id"])
        ):
            content = by_hand.read_page(
                (page["xml_text"] or "").replace("\n", "").replace("  ", " ")
            )
            if content and page["metadata_prefix"] == "marc":
                records += [
                    page | entry | by_hand.derive_links(entry["marc"])
                    for entry in content["entries"]
                    if entry["marc"]
                ]
        return records

    @cached_property
    def newest_harvests(self):
        """The (repository, harvest_id) of each repository's latest MARC harvest."""
        harvests = sorted(
            (page["repository"], page["harvest_id"])
            for page in self.pages
            if page["metadata_prefix"] == "marc"
        )
        return set(dict(harvests).items())
