"""Link tool calls in chats to their results and write them as canonical JSON.

A call has an identifier that its result repeats, and may name an earlier call
that it builds on.  Calls are hash-joined with their results, put in topological
order, checked against the tools' parameter schemas, and serialised with sorted
keys and no spare white space.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.llm.storage import stored

# What a parameter of each declared type may hold, as Spark names variant types.
JSON_TYPES = {
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))$", "number": r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$",
    "string": "^STRING$", "boolean": "^BOOLEAN$", "array": "^ARRAY", "object": "^OBJECT",
}


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level: how many calls must be answered before.

    ``calls`` has conv_id, call_id and after_id.  A call that names no known call
    has level 0.  Each round doubles the distance looked back, so the rounds grow
    with the logarithm of the longest chain.  Calls on a cycle, or after one, have
    no level.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after_id")).distinct()
    first = calls.groupBy("conv_id", "call_id").agg(F.min("after_id").alias("after_id"))
    rooted = first.join(known.withColumn("known", F.lit(True)), ["conv_id", "after_id"], "left")
    steps = stored(
        rooted.select(
            "conv_id", "call_id", F.when(F.col("known"), F.col("after_id")).alias("back"),
            F.when(F.col("known"), 1).otherwise(0).cast("long").alias("level"),
        ), "call-levels",
    )
    reach, total = 1, steps.count()
    while reach <= total and steps.where("back is not null").limit(1).count():
        far = steps.select(
            "conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"), F.col("level").alias("more")
        )
        steps = stored(
            steps.join(far, ["conv_id", "back"], "left").select(
                "conv_id", "call_id", F.col("further").alias("back"),
                (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"),
            ), "call-levels",
        )
        reach *= 2
    return steps.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("level")).alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call with its order, its problems and its canonical JSON.

    ``calls``: conv_id, turn, call_id, after_id, name, arguments (JSON text);
    ``results``: conv_id, turn, call_id, content; ``schemas``: name, parameter,
    type, required.  Sorting a chat by level, turn and call_id gives each call after
    those it builds on.  If several results answer a call, the first one counts and
    n_results tells their number.  Problems are a sorted list: "arguments" (not a
    JSON object), "cycle", "no result", "unknown tool", and "missing:", "type:" or
    "unexpected:" with a parameter.  Calls without an identifier are linked to
    nothing; repeated rows stay.
    """
    answers = results.where("call_id is not null").groupBy("conv_id", "call_id").agg(
        F.count("*").alias("n_results"), F.min(F.struct("turn", "content")).alias("answer")
    )
    tools = schemas.groupBy("name").agg(
        F.sort_array(F.collect_set(F.struct("parameter", "type", "required"))).alias("parameters")
    )
    given = F.try_parse_json("arguments")
    linked = (
        calls.select("conv_id", "turn", "call_id", "after_id", "name", "arguments")
        .join(answers, ["conv_id", "call_id"], "left")
        .join(call_levels(calls.where("call_id is not null")), ["conv_id", "call_id"], "left")
        .join(tools, "name", "left")
        .withColumn("given", given)
        .withColumn("types", F.transform_values(
            F.try_variant_get("given", "$", "map<string,variant>"), lambda _, value: F.schema_of_variant(value)
        ))
    )
    return linked.select(
        "conv_id", "turn", "call_id", "name", "level", F.coalesce("n_results", F.lit(0)).alias("n_results"),
        _problems().alias("problems"),
        F.to_json(F.struct(
            F.coalesce("given", F.to_variant_object(F.struct(F.col("arguments").alias("text")))).alias("arguments"),
            F.col("call_id").alias("id"), "name", F.col("answer.content").alias("result"),
        )).alias("message"),
    )


def _problems():
    """Sorted list of what is wrong with a call."""
    empty = F.array().cast("array<string>")

    def type_fits(parameter):
        kind = F.element_at("types", parameter.parameter)
        fits = F.lit(False)
        for name, pattern in JSON_TYPES.items():
            fits = fits | ((parameter.type == name) & kind.rlike(pattern))
        return fits

    def named(prefix, parameters):
        return F.transform(parameters, lambda p: F.concat(F.lit(prefix), p))

    parameters, names = F.col("parameters"), F.col("parameters.parameter")
    present = F.map_keys("types")
    missing = F.filter(parameters, lambda p: p.required & ~F.array_contains(present, p.parameter))
    wrong = F.filter(parameters, lambda p: F.array_contains(present, p.parameter) & ~type_fits(p))
    against_schema = F.concat(
        named("missing:", missing.parameter), named("type:", wrong.parameter),
        named("unexpected:", F.array_except(present, names)),
    )
    return F.array_sort(F.concat(
        F.when(F.col("types").isNull(), F.array(F.lit("arguments"))).otherwise(empty),
        F.when(F.col("call_id").isNotNull() & F.col("level").isNull(), F.array(F.lit("cycle"))).otherwise(empty),
        F.when(F.col("n_results").isNull(), F.array(F.lit("no result"))).otherwise(empty),
        F.when(parameters.isNull(), F.array(F.lit("unknown tool"))).otherwise(empty),
        F.when(parameters.isNotNull() & F.col("types").isNotNull(), against_schema).otherwise(empty),
    ))
