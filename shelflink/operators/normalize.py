"""Normalization rules: retag, remove or edit datafields before they are published.

Each step operates on a single field, so the whole rule set is a fold over each field and needs no shuffle.
Steps are passed as data, so the query plan has the same shape for any number of them.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    flatten,
    inline,
    lit,
    replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shelflink.functions import marc
from shelflink.functions.arrays import (
    nested_literal,
    evaluate_once,
    empty_if_null,
    value_counts,
)
from shelflink.functions.links import host_key
from shelflink.sources.tables import collect_config_rows

_STEP_TYPE = "struct<verb: string, tag: string, code: string, match_text: string, new_text: string, step_no: bigint>"


@dataclass(frozen=True)
class Step:
    """One action on the datafields with a given tag. Matching is literal and case-sensitive.

    - "retag" changes the tag to ``new_text`` and "remove" drops the field. If ``code`` is set, they only apply to
      fields where a subfield with that code starts with ``match_text``.
    - "replace" replaces every ``match_text`` with ``new_text`` in the subfields with that ``code``.
    """

    verb: str
    tag: str
    code: str | None = None
    match_text: str | None = None
    new_text: str | None = None
    step_no: int = 0

    @property
    def is_complete(self) -> bool:
        """Whether the verb is supported and has all required arguments. Incomplete steps are ignored."""
        if self.verb == "replace":
            return (
                self.code is not None
                and bool(self.match_text)
                and self.new_text is not None
            )
        is_condition_valid = self.code is None or self.match_text is not None
        if self.verb == "retag":
            return is_condition_valid and self.new_text is not None
        return is_condition_valid and self.verb == "remove"


def collect_rule_steps(rules: DataFrame) -> list[Step]:
    """Collect the steps of a rule table in execution order: highest priority first, then by ``step_no``."""
    rows = sorted(
        collect_config_rows(rules), key=lambda row: (-row.priority, row.step_no)
    )
    return [
        Step(row.verb, row.tag, row.code, row.match_text, row.new_text, row.step_no)
        for row in rows
    ]


def _steps_by_tag(steps: Sequence[Step]) -> Column:
    """Build a map from a field's original tag to the steps that may apply to it, so all others can be skipped."""
    complete_steps = [step for step in steps if step.is_complete]
    steps_by_tag = {step.tag: [] for step in complete_steps}
    for original_tag, candidate_steps in steps_by_tag.items():
        possible_tags = {original_tag}
        for step in complete_steps:
            if step.tag in possible_tags:
                candidate_steps.append(asdict(step))
                if step.verb == "retag":
                    possible_tags.add(step.new_text)
    return nested_literal(steps_by_tag, f"map<string, array<{_STEP_TYPE}>>")


def _outcome_struct(field: Column, removed: Column, touched_by: Column) -> Column:
    return struct(
        field.alias("field"), removed.alias("removed"), touched_by.alias("touched_by")
    )


def _apply_step(outcome: Column, step: Column) -> Column:
    field = outcome["field"]
    verb = step["verb"]
    code = step["code"]
    match_text = step["match_text"]

    def replace_value(subfield: Column) -> Column:
        return replace(subfield["value"], match_text, step["new_text"])

    def matches_step(subfield: Column) -> Column:
        condition = when(
            verb == "replace", replace_value(subfield) != subfield["value"]
        )
        return (subfield["code"] == code) & condition.otherwise(
            subfield["value"].startswith(match_text)
        )

    subfields = transform(
        field["subfields"],
        lambda item: when(
            item["code"] == code, item.withField("value", replace_value(item))
        ).otherwise(item),
    )
    updated_field = (
        when(verb == "retag", field.withField("tag", step["new_text"]))
        .when(verb == "replace", field.withField("subfields", subfields))
        .otherwise(field)
    )
    is_candidate = ~outcome["removed"] & (field["tag"] == step["tag"])
    should_apply = is_candidate & (
        code.isNull() | exists(field["subfields"], matches_step)
    )
    touched_by = concat(outcome["touched_by"], array(step["step_no"]))
    return when(
        should_apply, _outcome_struct(updated_field, verb == "remove", touched_by)
    ).otherwise(outcome)


def _apply_steps_to_fields(fields: Column | str, steps: Sequence[Step]) -> Column:
    """Return a struct per field: the final ``field``, a ``removed`` flag and the steps applied (``touched_by``)."""
    steps_by_tag = _steps_by_tag(steps)

    def apply_steps(field: Column) -> Column:
        initial = _outcome_struct(field, lit(False), array().cast("array<bigint>"))
        return aggregate(
            empty_if_null(try_element_at(steps_by_tag, field["tag"])),
            initial,
            _apply_step,
        )

    return transform(empty_if_null(fields), apply_steps)


def normalize(records: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order, each to the previous step's output. Adds the field count ``n_removed``."""
    retained_fields = F.filter(
        _apply_steps_to_fields("datafields", steps), lambda outcome: ~outcome["removed"]
    )["field"]
    n_removed = size(empty_if_null("datafields")) - size("kept")
    return (
        records.withColumn("kept", evaluate_once(retained_fields))
        .withColumns({"datafields": col("kept"), "n_removed": n_removed})
        .drop("kept")
    )


def retag_fields(
    records: DataFrame,
    old: str,
    new: str,
    code: str | None = None,
    prefixes: Sequence[str] = ("",),
) -> DataFrame:
    """Change tag ``old`` to ``new``, optionally only where subfield ``code`` starts with one of ``prefixes``."""
    return normalize(
        records, [Step("retag", old, code, prefix, new) for prefix in prefixes]
    )


def remove_fields(
    records: DataFrame, tags: Sequence[str], code: str | None = None, prefix: str = ""
) -> DataFrame:
    """Drop fields with the given tags, optionally only where subfield ``code`` starts with ``prefix``."""
    return normalize(records, [Step("remove", tag, code, prefix) for tag in tags])


def replace_contents(
    records: DataFrame, tags: Sequence[str], code: str, old: str, new: str
) -> DataFrame:
    """Replace ``old`` with ``new`` in the ``code`` subfields of fields with the given tags."""
    return normalize(records, [Step("replace", tag, code, old, new) for tag in tags])


def compute_rule_impact(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the fields and records that each step changes when the full rule table is applied."""
    applied_steps = flatten(
        _apply_steps_to_fields("datafields", collect_rule_steps(rules))["touched_by"]
    )
    counts = (
        records.select(inline(value_counts(applied_steps, "step_no", "n")))
        .groupBy("step_no")
        .agg(F.sum("n").alias("n_fields"), count("*").alias("n_records"))
    )
    return (
        rules.select("step_no", "rule_name", "verb")
        .join(counts, "step_no", "left")
        .fillna(0)
    )


def count_withheld_web_links(records: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Count, per host, the web link fields that the steps keep and drop, and the records left with no links."""
    web_fields = col("web_fields")
    link_outcomes = zip_with(
        web_fields,
        _apply_steps_to_fields(web_fields, steps),
        lambda field, outcome: struct(
            marc.first_subfield_value(field["subfields"], "u").alias("url"),
            outcome["removed"].alias("withheld"),
        ),
    )
    web_links = (
        records.select(
            "bib_id", marc.filter_fields_by_tag("856", "956").alias("web_fields")
        )
        .select("bib_id", evaluate_once(link_outcomes).alias("verdicts"))
        .withColumn("unlinked_id", when(array_min("verdicts.withheld"), col("bib_id")))
        .select("unlinked_id", inline("verdicts"))
    )
    return web_links.groupBy(host_key("url").alias("host_key")).agg(
        count_if(~col("withheld")).alias("n_published"),
        count_if("withheld").alias("n_withheld"),
        count_distinct("unlinked_id").alias("n_records_unlinked"),
    )
