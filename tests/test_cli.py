"""The command-line runner lists every job and rejects unknown ones."""

from __future__ import annotations

import pytest

from spendscore.__main__ import main
from spendscore.jobs import JOBS


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
