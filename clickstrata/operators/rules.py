"""Named data-quality rules and their pass/fail counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy. With `drops=False`, failing rows are counted but kept."""

    name: str
    condition: str
    drops: bool = True

    @property
    def passes(self) -> Column:
        """Whether a row satisfies the condition. A null result counts as a failure."""
        return expr(f"coalesce({self.condition}, false)")


def passes_drop_rules(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that pass every rule with `drops=True`."""
    return reduce(and_, [rule.passes for rule in rules if rule.drops], lit(True))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated names of the rules that a row fails, in rule order."""
    return concat_ws(",", *[when(~rule.passes, rule.name) for rule in rules])


def rule_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the rows that pass each rule, fail it, and fail only that rule, in a single scan."""
    failure_count = sum((~rule.passes).cast("int") for rule in rules)
    rule_metrics = [
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(rule.passes).alias("passed_rows"),
            count_if(~rule.passes).alias("failed_rows"),
            count_if(~rule.passes & (failure_count == 1)).alias("sole_failures"),
        )
        for rule in rules
    ]
    return df.agg(array(*rule_metrics).alias("rules")).select(inline("rules"))


class RuleValidator:
    """Enforces rules during a single write and collects pass/fail counts in the same scan."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._observation = Observation()

    def enforce(self, df: DataFrame) -> DataFrame:
        """Drop failing rows. Downstream steps must not evaluate the result twice, as range partitioning would."""
        if not self._rules:
            return df
        failures = [count_if(~rule.passes).alias(rule.name) for rule in self._rules]
        return df.observe(
            self._observation, count("*").alias("_rows"), *failures
        ).filter(passes_drop_rules(self._rules))

    def outcomes(self) -> dict[str, dict[str, int]]:
        """Return the passed and failed row counts per rule. Call this after the write has finished."""
        if not self._rules:
            return {}
        failures = dict(self._observation.get)
        total_rows = failures.pop("_rows")
        return {
            name: {"passed": total_rows - failed, "failed": failed}
            for name, failed in failures.items()
        }
