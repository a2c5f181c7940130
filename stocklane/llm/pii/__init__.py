"""PII detection and redaction for plain or obfuscated email addresses, IP addresses, card numbers and phone numbers.

* ``transducers`` deobfuscates text and tracks the source offset of each character.
* ``identifiers`` detects identifiers in the original and the normalised text.
* ``redaction`` applies both to a DataFrame of documents.
"""
