"""Test that generated test files are deterministic and can be compared byte for byte."""

import time

from tests.support import workbook


def test_workbook_bytes_do_not_depend_on_current_time(monkeypatch):
    original = workbook([("a", "b")])
    an_hour_later = time.time() + 3600
    monkeypatch.setattr(time, "time", lambda: an_hour_later)
    assert workbook([("a", "b")]) == original
