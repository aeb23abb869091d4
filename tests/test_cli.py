"""The command line resolves jobs by dotted path and rejects unknown names."""

from __future__ import annotations

import pytest

from tripkit.__main__ import resolve
from tripkit.plans import dashboard


def test_resolve_finds_jobs():
    assert resolve("plans.dashboard.peak_months") is dashboard.peak_months


@pytest.mark.parametrize("name", ["plans.dashboard.nothing", "plans.nothing.job"])
def test_resolve_rejects_unknown_names(name):
    with pytest.raises(SystemExit):
        resolve(name)
