"""The sink retry policy: bounded attempts with exponentially growing waits."""

from __future__ import annotations

import pytest

from wattline.sinks.retry import RetryPolicy


def test_retries_until_success_with_doubling_waits():
    waits: list[float] = []
    calls = {"n": 0}

    def flaky():
        calls["n"] += 1
        if calls["n"] < 4:
            raise OSError("made-up write failure for the test")

    policy = RetryPolicy(retries=5, base_seconds=1.0, sleep=waits.append)
    policy.run("state", 3, flaky)
    assert waits == [1.0, 2.0, 4.0]
    assert list(policy.report) == [("state", 3, 4, 7.0)]


def test_gives_up_after_five_retries():
    waits: list[float] = []

    def broken():
        raise OSError("made-up write failure for the test")

    policy = RetryPolicy(sleep=waits.append)
    with pytest.raises(OSError):
        policy.run("index", 0, broken)
    assert waits == [1.0, 2.0, 4.0, 8.0, 16.0]
    assert policy.report[-1][2] == 6
