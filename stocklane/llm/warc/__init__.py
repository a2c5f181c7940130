"""Web archives in the WARC format (ISO 28500).

* ``records`` serializes, parses and validates individual records.
* ``members`` streams the decompressed content of a gzip member.
* ``salvage`` scans an archive, skipping corrupt byte ranges.
* ``archives`` writes a DataFrame of pages as archives and reads a folder of archives into a DataFrame.
"""
