"""The command line runs a job end to end."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from coursemill.__main__ import main


def test_publish_command(spark, small_dir, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "published")
    assert main(["publish", "--input", small_dir, "--output", out]) == 0
    printed = capsys.readouterr().out
    assert "terms.json" in printed and "catalog_" in printed
    assert isinstance(json.load(open(os.path.join(out, "terms.json"))), list)


def test_refresh_needs_terms(spark, small_dir):
    with pytest.raises(SystemExit):
        main(["refresh", "--input", small_dir, "--output", tempfile.mkdtemp(prefix="run-", dir="/tmp")])
