"""Locate and read the vocabulary files of public tokenizers."""

import os
from pathlib import Path


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` under TOKENIZER_DIR if no path is given.

    The contents are serialized with the job, so executors do not need a local copy.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
