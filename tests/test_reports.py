import pytest

from shoptalk.plans import reports as R

NAMES = [r.name for r in R.REPORTS.values()]


def test_report_catalogue_rejects_unknown_id():
    with pytest.raises(ValueError):
        R.report(11)
