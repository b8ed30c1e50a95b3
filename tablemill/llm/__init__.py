"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Unless documented otherwise, each operator:

* returns one row per input row, so duplicates are preserved and empty input produces empty output;
* treats null text as empty, and processes each text in full regardless of length;
* accepts any names and values in columns it does not read. Columns it adds overwrite input columns of the
  same name.
"""
