"""Find duplicate passages in a corpus using a distributed enhanced suffix array.

A full suffix array would be many times the size of the corpus. This sparse one indexes only the suffixes that
start at an *anchor*: the position with the minimum rolling hash in a window of ``min_length`` bytes. Identical
windows have their anchor at the same offset, so no repeat of that length is missed, and the array can be
partitioned into one independent *bucket* per anchor value.

* ``anchors`` splits a text into *fragments*: runs of windows that share an anchor.
* ``index`` keeps the fragments whose anchor recurs, deduplicates them, and splits oversized buckets.
* ``intervals`` traverses a bucket's longest common prefix (LCP) interval tree to find its maximal repeats.
* ``removal`` removes the repeated bytes from the documents.
* ``passages`` reports each maximal repeat with all its occurrences.
"""
