"""postmask: de-identification of nested social-media posts and free text on Spark.

Subpackages: ``functions`` (Column -> Column rules, spans, links, pseudonyms),
``operators`` (DataFrame -> DataFrame steps over nested post levels),
``sources`` (landed NDJSON lines, JSON-lines sink, pseudonym dictionary
store), ``plans`` (the anonymization pipeline and ready-to-run jobs) and
``streaming`` (continuous jobs over landing folders).
"""
