"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

* ``warc``: web archive writing and corruption-tolerant reading.
* ``url_filter``: allow and block rules, and a blocklist of any size.
* ``quality``: line-level and document-level quality filtering.
* ``toxicity``: a calibrated classifier trained on labelled documents.
* ``simhash``: near-duplicate document clustering.
* ``repeats``: duplicate passage detection.
* ``pii``: detection and redaction of personal data, including obfuscated forms.
* ``mixing``: upsampling and downsampling sources to target weights.
* ``bpe``: byte-level BPE encoding and decoding.
* ``top_k``: exact maximum inner product search.
* ``queries``: a report for each of the above, run on a directory of corpus tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
