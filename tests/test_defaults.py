"""Tests for the default link sources and normalization rules, using headings with real, public identifiers."""

import pytest

from shelflink.plans.catalog import normalize_records
from shelflink.plans.enhancement import enhance_records
from tests.support import made_up

AUGUSTINE = dict(
    wd="Q8018",
    wp="Augustine of Hippo",
    p244="n80126290",
    p214="66806872",
    p1871="cnp01302049",
    p345="nm1240835",
    p3123="augustine",
    p245="500104317",
    p2163="61554",
)
AUGUSTINE_EXPECTED_LINKS = [
    "https://www.wikidata.org/wiki/Q8018",
    "https://en.wikipedia.org/wiki/Augustine_of_Hippo",
    "https://thesaurus.cerl.org/record/cnp01302049",
    "http://www.imdb.com/nm1240835",
    "http://plato.stanford.edu/entries/augustine",
    "http://vocab.getty.edu/page/ulan/500104317",
]
SOUTER = dict(
    wd="Q4720124",
    wp="Alexander Souter",
    p244="n88638867",
    p214="1159",
    p1816="mp141707",
    p1415="101075166",
    p2163="1485105",
)
SOUTER_EXPECTED_LINKS = [
    "https://www.wikidata.org/wiki/Q4720124",
    "https://en.wikipedia.org/wiki/Alexander_Souter",
    "http://www.npg.org.uk/collections/search/person/mp141707",
    "http://www.oxforddnb.com/index/101075166",
    "http://id.worldcat.org/fast/1485105",
]


@pytest.mark.parametrize(
    ("entity", "own_links", "gains"),
    [
        (AUGUSTINE, ["http://id.worldcat.org/fast/61554"], AUGUSTINE_EXPECTED_LINKS),
        (SOUTER, [], SOUTER_EXPECTED_LINKS),
    ],
)
def test_default_sources(spark, tmp_path, entity, own_links, gains):
    authority_uri = f"http://id.loc.gov/authorities/names/{entity['p244']}"
    input_links = [
        authority_uri,
        f"https://viaf.org/viaf/LC|{entity['p244']}",
        *own_links,
    ]
    record = made_up.record(
        1, made_up.field("700", *(f"0{link}" for link in input_links))
    )
    made_up.write_rows(tmp_path / "bib_records.parquet", "bib_records", [record])
    made_up.write_rows(tmp_path / "id_lookup.parquet", "id_lookup", [entity])

    output_links = (
        enhance_records(spark, str(tmp_path)).first().marc_text.split("$0")[1:]
    )

    assert output_links == [
        authority_uri,
        f"https://viaf.org/viaf/{entity['p214']}",
        *own_links,
        *gains,
    ]


def test_default_rules(spark, tmp_path):
    fields = [
        made_up.field("035", "a(CKB)1"),
        made_up.field("650", "0(uri) http://id.example/1"),
        made_up.field("655", "0(uri) http://id.example/2"),
        made_up.field("773", "w(CKB)1"),
        made_up.field("776", "w(CKB)1"),
        made_up.field("856", "uhttp://archive.org/x"),
        made_up.field("956", "uhttps://archive.org/x"),
    ]
    made_up.write_rows(
        tmp_path / "bib_records.parquet", "bib_records", [made_up.record(1, *fields)]
    )
    assert normalize_records(spark, str(tmp_path)).first().marc_text.splitlines()[
        2:
    ] == [
        "650   $0http://id.example/1",
        "655   $0(uri) http://id.example/2",
        "776   $w(CKB)1",
        "856   $uhttps://archive.org/x",
    ]
