"""Job parameters are checked when they are set."""

import pytest

from roadhealth.config import ALL_STATES, DEFAULT, NATIONWIDE, JobConfig


def test_defaults():
    assert DEFAULT.state_list == ("DF", "RJ", "SP")
    assert DEFAULT.municipality_keys == (330455, 530010, 355030)
    assert NATIONWIDE.state_list == ALL_STATES and NATIONWIDE.municipality_keys is None
    assert len(ALL_STATES) == 27


@pytest.mark.parametrize(
    "changes",
    [{"states": ("SP", "XX")}, {"months": (0, 1)}, {"municipalities": (3304557, "x")}, {"broadcast_max_rows": -1}],
)
def test_bad_parameters_fail_clearly(changes):
    with pytest.raises(ValueError):
        JobConfig(**changes)
