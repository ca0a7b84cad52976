"""Preparing text corpora for language-model training, as Spark jobs.

One module per operator; each takes and returns DataFrames. Rules that hold
throughout:

* Only the named id, text or vector columns are read, so further columns of any
  name do no harm. Where a result keeps the input's columns, it keeps them all.
* A null text counts as an empty one unless a module says otherwise. Null ids
  are values like any other and sort first.
* Rows that repeat an id are handled as documents of their own, unless id and
  text are both the same and a module says that they count once.
* An empty table gives an empty result with the same columns.
"""
