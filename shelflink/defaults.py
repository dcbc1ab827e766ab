"""Default rows used when a data directory has no ``link_sources`` or no ``norm_rules`` table."""

# Public link sources in precedence order: (lookup column, name, URL template with "$1" as the ID placeholder).
_LINK_SOURCES = [
    ("wd", "Wikidata", "https://www.wikidata.org/wiki/$1"),
    ("wp", "Wikipedia", "https://en.wikipedia.org/wiki/$1"),
    ("lcnum", "Library of Congress authorities", "http://id.loc.gov/authorities/$1"),
    ("p1871", "CERL Thesaurus", "https://thesaurus.cerl.org/record/$1"),
    (
        "p1156",
        "Scopus sources",
        "https://www.scopus.com/source/sourceInfo.uri?sourceId=$1",
    ),
    (
        "p1816",
        "National Portrait Gallery",
        "http://www.npg.org.uk/collections/search/person/$1",
    ),
    ("p724", "Internet Archive", "https://archive.org/details/$1"),
    ("p1669", "Getty CONA", "http://vocab.getty.edu/cona/$1"),
    ("p214", "VIAF", "https://viaf.org/viaf/$1"),
    ("p1667", "Getty TGN", "http://vocab.getty.edu/page/tgn/$1"),
    ("p402", "OpenStreetMap", "https://www.openstreetmap.org/relation/$1"),
    ("p1960", "Google Scholar", "https://scholar.google.com/citations?user=$1"),
    ("p244", "Library of Congress authorities", "http://id.loc.gov/authorities/$1"),
    ("p345", "IMDb", "http://www.imdb.com/$1"),
    ("p212", "ISBN-13", "https://www.wikidata.org/wiki/Special:BookSources/$1"),
    ("p3241", "Catholic Encyclopedia", "http://www.newadvent.org/cathen/$1.htm"),
    ("p760", "DPLA", "http://dp.la/item/$1"),
    (
        "p2671",
        "Google Knowledge Graph",
        "https://kgsearch.googleapis.com/v1/entities:search?key=API_KEY&ids=$1",
    ),
    ("p1649", "KMDb", "http://www.kmdb.or.kr/eng/vod/mm_basic.asp?person_id=$1"),
    ("p243", "WorldCat", "http://www.worldcat.org/oclc/$1"),
    (
        "p672",
        "MeSH tree",
        "http://l.academicdirect.org/Medicine/Informatics/MESH/browse/tree/?t=$1",
    ),
    ("p846", "GBIF", "http://www.gbif.org/species/$1"),
    ("p1014", "Getty AAT", "http://vocab.getty.edu/page/aat/$1"),
    (
        "p3123",
        "Stanford Encyclopedia of Philosophy",
        "http://plato.stanford.edu/entries/$1",
    ),
    ("p236", "ISSN", "https://www.worldcat.org/issn/$1"),
    ("p727", "Europeana", "http://data.europeana.eu/item/$1"),
    ("p830", "Encyclopedia of Life", "http://eol.org/pages/$1"),
    ("p1417", "Encyclopaedia Britannica", "https://www.britannica.com/$1"),
    ("p1144", "Library of Congress catalog", "https://lccn.loc.gov/$1"),
    (
        "p1157",
        "US Congress biographies",
        "http://bioguide.congress.gov/scripts/biodisplay.pl?index=$1",
    ),
    ("p1184", "Handle", "http://hdl.handle.net/$1"),
    (
        "p486",
        "MeSH descriptors",
        "https://www.nlm.nih.gov/cgi/mesh/2016/MB_cgi?field=uid&term=$1",
    ),
    (
        "p2036",
        "African Plant Database",
        "http://www.ville-ge.ch/musinfo/bd/cjb/africa/details.php?langue=an&id=$1",
    ),
    ("p245", "Getty ULAN", "http://vocab.getty.edu/page/ulan/$1"),
    ("p1566", "GeoNames", "http://sws.geonames.org/$1"),
    ("p675", "Google Books", "https://books.google.com/books?id=$1"),
    (
        "p1795",
        "Smithsonian American Art Museum",
        "http://americanart.si.edu/collections/search/artist/?id=$1",
    ),
    ("p1415", "Oxford Biography Index", "http://www.oxforddnb.com/index/$1"),
    ("p957", "ISBN-10", "https://www.wikidata.org/wiki/Special:BookSources/$1"),
    ("p496", "ORCID", "https://orcid.org/$1"),
    ("p1230", "JSTOR journals", "http://www.jstor.org/journal/$1"),
    ("p2163", "FAST", "http://id.worldcat.org/fast/$1"),
]

# URL prefixes that identify open-access copies.
_OPEN_ACCESS_URL_PREFIXES = (
    "http://hdl.handle.net",
    "https://archive.org/",
    "http://books.google.com",
)
# Linking fields that a vendor's knowledge base populates with its own identifiers.
_VENDOR_LINK_TAGS = ("762", "770", "771", "772", "773", "774", "775", "780", "785")
# Fields whose links are exported with a prefix.
_PREFIXED_TAGS = (
    "020",
    "022",
    "035",
    "100",
    "110",
    "111",
    "600",
    "610",
    "650",
    "651",
    "700",
    "710",
    "830",
)

# Normalization steps: (name, priority, action, tag, code, match text, replacement text).
_STEPS = [
    ("hide web links", 3, "retag", "856", None, None, "956"),
    *(
        ("show open links", 2, "retag", "956", "u", prefix, "856")
        for prefix in _OPEN_ACCESS_URL_PREFIXES
    ),
    ("drop vendor data", 1, "remove", "035", "a", "(CKB)", None),
    *(
        ("drop vendor data", 1, "remove", tag, "w", "(CKB)", None)
        for tag in _VENDOR_LINK_TAGS
    ),
    ("drop hidden links", 1, "remove", "956", None, None, None),
    *(("bare links", 1, "replace", tag, "0", "(uri) ", "") for tag in _PREFIXED_TAGS),
]

# Default rows for both tables, in the column order of ``schemas.TABLE_SCHEMAS``.
DEFAULT_ROWS = {
    "link_sources": [
        (precedence, *source, None) for precedence, source in enumerate(_LINK_SOURCES)
    ],
    "norm_rules": [(step_no, *step) for step_no, step in enumerate(_STEPS, 1)],
}
