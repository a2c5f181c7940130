"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

* ``words`` tokenises texts and normalises obfuscated words.
* ``lexicon`` defines the built-in word lists and learns additional terms from labelled documents.
* ``features`` converts texts to a dense feature matrix.
* ``boosting`` fits the trees and the calibrator on a feature matrix.
* ``classifier`` trains a model on a bounded sample and scores whole tables with it.
"""
