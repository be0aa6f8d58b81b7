"""Test that steps restore the session's original configuration."""

from __future__ import annotations

from contextvars import Context

import pytest

from tallyhouse.llm.steps import SHUFFLE_CLEANUP_SETTING, run_step, tidying_up


def test_shuffle_cleanup_stays_enabled_until_last_concurrent_step_exits(spark):
    session = spark.newSession()
    steps = [(Context(), tidying_up(session)) for _ in range(2)]
    for thread_context, step in steps:
        thread_context.run(step.__enter__)
    for (thread_context, step), expected in zip(steps, ["true", "false"]):
        thread_context.run(step.__exit__, None, None, None)
        assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == expected


@pytest.mark.parametrize("setting", ["true", "false"])
def test_failed_step_restores_shuffle_cleanup_setting(spark, setting):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_SETTING, setting)
    with pytest.raises(ZeroDivisionError):
        run_step(session, lambda: 1 / 0)
    assert session.conf.get(SHUFFLE_CLEANUP_SETTING) == setting
