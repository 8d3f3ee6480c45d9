"""Turn an exported snapshot into a consistent state that the operations can run on.

References never form a circle, so the tables are repaired once each, parents
first: a removed row is already gone when the rows that refer to it are judged.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.operators.batch import any_of, flag, is_true
from depotline.schema import TABLE_KEYS
from depotline.sources.state import State, cut_lineage

#: Rows that may be referred to by their role: the table that holds them and what tells them.
ROLES = {"workers": ("employees", "worker"), "drivers": ("employees", "driver is not null"), "owners": ("users", "is_owner")}


@dataclass(frozen=True)
class Rules:
    """How one table is repaired.

    `location` names a label that may be misspelt, `clear` maps an optional reference to its
    (parent, column), `needs` lists (own columns, parent, its columns), and `limit`
    tells rows whose values are out of range.
    """

    location: str | None = None
    clear: tuple[tuple[str, str, str], ...] = ()
    needs: tuple[tuple[tuple[str, ...], str, tuple[str, ...]], ...] = ()
    limit: str = "false"


#: Parents come before the tables that refer to them.
RULES = {
    "users": Rules(),
    "locations": Rules(),
    "products": Rules(),
    "employees": Rules(needs=((("username",), "users", ("username",)),)),
    "businesses": Rules("location", limit="rating not between 1 and 5"),
    "delivery_services": Rules("home_base", clear=(("manager", "workers", "username"),)),
    "vans": Rules("located_at", clear=(("driven_by", "drivers", "username"),), needs=((("id",), "delivery_services", ("id",)),)),
    "contain": Rules(needs=((("id", "tag"), "vans", ("id", "tag")), (("barcode",), "products", ("barcode",))), limit="quantity <= 0"),
    "fund": Rules(needs=((("username",), "owners", ("username",)), (("business",), "businesses", ("long_name",)))),
    "work_for": Rules(needs=((("username",), "workers", ("username",)), (("id",), "delivery_services", ("id",)))),
    "trains": Rules(needs=((("trainer",), "workers", ("username",)), (("trainee",), "workers", ("username",)))),
}


def _plain(label: Column) -> Column:
    return F.lower(F.trim(label))


def _fix_label(df: DataFrame, column: str, locations: DataFrame) -> DataFrame:
    """Replace a value that is no label by the only label that equals it without case and outer spaces; add `_fixed`."""
    spelt = locations.select("label").distinct().groupBy(_plain(F.col("label")).alias("_plain")).agg(
        F.min("label").alias("_label"), F.count(F.lit(1)).alias("_labels")
    )
    df = flag(df, locations, [(column, "label")], "_known").join(spelt.where("_labels = 1"), _plain(F.col(column)) == F.col("_plain"), "left")
    df = df.withColumn("_fixed", ~F.col("_known") & F.col("_label").isNotNull())
    return df.withColumn(column, F.when(F.col("_fixed"), F.col("_label")).otherwise(F.col(column))).drop("_plain", "_label", "_labels", "_known")


def repair_state(state: State) -> tuple[State, State, DataFrame]:
    """The repaired state, the removed rows as they were, and one row per repair.

    Repairs are (table_name, key, action): `fix_location` corrects a label's case and outer
    spaces, `clear_<column>` empties an optional reference to nobody, and `remove` drops a row
    that refers to no remaining row or breaks a limit. A removed row is listed only as
    `remove`. NULL references are left alone. Repairing the result again changes nothing.
    """
    kept, removed, repairs = {}, {}, []

    def parent(name: str) -> DataFrame:
        table, role = ROLES.get(name, (name, "true"))
        return kept[table].where(role)

    for name, rules in RULES.items():
        columns = state[name].columns
        df = state[name].withColumn("_row", F.struct(*columns)).withColumn("_fixed", F.lit(False))
        actions, broken = [F.when(F.col("_fixed"), F.lit("fix_location"))], [is_true(F.expr(rules.limit))]
        needs = rules.needs
        if rules.location:
            df = _fix_label(df, rules.location, kept["locations"])
            needs += (((rules.location,), "locations", ("label",)),)
        for column, table, key in rules.clear:
            df = flag(df, parent(table), [(column, key)], f"_has_{column}")
            lost = F.col(column).isNotNull() & ~F.col(f"_has_{column}")
            actions.append(F.when(lost, F.lit(f"clear_{column}")))
        for i, (own, table, keys) in enumerate(needs):
            df = flag(df, parent(table), list(zip(own, keys)), f"_met_{i}")
            broken.append(~any_of([F.col(c).isNull() for c in own]) & ~F.col(f"_met_{i}"))
        df = df.withColumn("_removed", any_of(broken)).withColumn("_actions", F.array_compact(F.array(*actions)))
        for column, _, _ in rules.clear:
            df = df.withColumn(column, F.when(F.col(f"_has_{column}"), F.col(column)))
        judged = cut_lineage(df.select(*columns, "_row", "_removed", "_actions"))
        kept[name] = judged.where("not _removed").select(*columns)
        removed[name] = judged.where("_removed").select("_row.*")
        key = F.concat_ws("|", *[F.col(f"_row.{c}").cast("string") for c in TABLE_KEYS[name]])
        action = F.explode(F.when(F.col("_removed"), F.array(F.lit("remove"))).otherwise(F.col("_actions")))
        repairs.append(judged.select(F.lit(name).alias("table_name"), key.alias("key"), action.alias("action")))
    return State(kept), State(removed), reduce(DataFrame.union, repairs).distinct()
