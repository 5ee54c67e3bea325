"""The request routing timeline omits stage transitions that cannot change the served version."""

import random

import pytest

from corpuslab.operators import registry
from corpuslab.sources.tables import SCHEMAS, create_local_dataframe
from tests.support import at


def version(name, number, stage):
    return (
        name,
        number,
        number * 10 if number % 3 else None,
        "READY",
        stage,
        at(-9),
        at(-9),
        None,
    )


def test_timeline_omits_transitions_shadowed_by_unchanged_higher_version(spark):
    versions = [
        version("m", 1, "None"),
        version("m", 8, "Production"),
        version("m", 9, "Staging"),
    ]
    transitions = [
        (i, at(i), "transition", "m", 1, stage, None, None)
        for i, stage in enumerate(["Production", "Staging"] * 50)
    ]
    replayed = registry.replay_changes(
        create_local_dataframe(spark, versions, SCHEMAS["model_versions"]),
        create_local_dataframe(spark, transitions, SCHEMAS["registry_changes"]),
    )
    timeline_df = registry.serving_timeline(replayed).orderBy("stage", "position")
    assert timeline_df.select("stage", "version").collect() == [
        ("None", 1),
        ("None", None),
        ("Production", 8),
        ("Staging", 9),
    ]
