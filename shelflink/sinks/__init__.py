"""Writers for MARCXML, tar.gz bundles, ID lists, sitemaps and N-Triples. Each expects a new output folder."""
