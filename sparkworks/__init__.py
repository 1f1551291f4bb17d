"""sparkworks: batch and streaming data jobs on PySpark.

Areas: traffic-log totals (:mod:`sparkworks.plans.traffic`), text indexing
(:mod:`sparkworks.plans.text_index`), film ratings
(:mod:`sparkworks.plans.ratings`, :mod:`sparkworks.plans.recommend`), a
sparse keyed cell table (:mod:`sparkworks.plans.cells`), file listings and
tree copies (:mod:`sparkworks.plans.manifest`,
:mod:`sparkworks.plans.transfer`), and their streaming forms
(:mod:`sparkworks.streaming`).
"""
