"""Graph walks over the seller hierarchy and the customer link graph.

Both run as iterative DataFrame plans: each round is a join or a grouped
aggregate, the loop ends when a round changes nothing, and every round's
state is checkpointed to the shared checkpoint folder so the lineage stays
short and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.contract import MONEY
from martworks.operators.enrich import on_enriched
from martworks.operators.sizing import broadcast_if_bounded
from martworks.session import ensure_checkpoint_dir

# Phone numbers that hold no identity (placeholder for missing numbers).
PLACEHOLDER_PHONES = ("0000000000",)


def reporting_chain(sellers: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Walk from every seller up the manager_id links to the top of the chain.

    Output: id, top_id, depth, chain (ids from the own manager to top_id).
    A walk that meets an id twice is a cycle: top_id and depth are NULL and
    chain holds the ids met before the repeat.
    """
    spark = sellers.sparkSession
    ensure_checkpoint_dir(spark)
    known_ids = sellers.select(F.col("id").alias("nxt"), F.lit(True).alias("_known"))
    parent = (
        sellers.select(F.col("id").alias("cur"), F.col("manager_id").alias("nxt"))
        .join(known_ids, "nxt", "left")
        .select("cur", F.when(F.col("_known"), F.col("nxt")).alias("nxt"))
    )
    parent = broadcast_if_bounded(parent)
    state = sellers.select("id", F.col("id").alias("cur"), F.array().cast("array<bigint>").alias("chain"))
    results = []
    rounds = 0
    while True:
        step = state.join(parent, "cur", "left")
        ended = step.where(F.col("nxt").isNull()).select(
            "id", F.col("cur").alias("top_id"), F.size("chain").cast("int").alias("depth"), "chain"
        )
        repeat = F.array_contains("chain", F.col("nxt")) | (F.col("nxt") == F.col("id"))
        cycled = step.where(F.col("nxt").isNotNull() & repeat).select(
            "id", F.lit(None).cast("bigint").alias("top_id"), F.lit(None).cast("int").alias("depth"), "chain"
        )
        results.append(ended.unionByName(cycled).checkpoint())
        state = (
            step.where(F.col("nxt").isNotNull() & ~repeat)
            .select("id", F.col("nxt").alias("cur"), F.concat("chain", F.array("nxt")).alias("chain"))
            .checkpoint()
        )
        rounds += 1
        if state.isEmpty() or (max_rounds is not None and rounds >= max_rounds):
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def _link_keys(shoppers: DataFrame) -> DataFrame:
    phone = F.regexp_replace(F.col("phone_number"), " ", "")
    phone_key = F.when((phone != "") & ~phone.isin(*PLACEHOLDER_PHONES), phone)
    first = F.lower(F.trim("first_name"))
    last = F.lower(F.trim("last_name"))
    name_key = F.when(
        first.isNotNull() & last.isNotNull() & F.col("pincode").isNotNull(),
        F.to_json(F.array(first, last, F.col("pincode"))),
    )
    return shoppers.select("customer_id", phone_key.alias("phone_key"), name_key.alias("name_key"))


def customer_duplicate_groups(shoppers: DataFrame) -> DataFrame:
    """Connected components of customers linked by phone or by name and pincode.

    Each round lowers every customer's label to the smallest label among the
    customers sharing its phone key or its name key (two grouped minimums,
    combined map-side, so a key shared by millions of rows costs one row per
    task), until no label changes. Labels start as the customer's own id, so
    a component ends labelled by its smallest id. No pair of customers is
    ever materialised.
    """
    spark = shoppers.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = _link_keys(shoppers).withColumn("label", F.col("customer_id")).checkpoint()
    while True:
        by_phone = nodes.where(F.col("phone_key").isNotNull()).groupBy("phone_key").agg(F.min("label").alias("_p"))
        by_name = nodes.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(F.min("label").alias("_n"))
        new_label = F.least("label", "_p", "_n")
        updated = (
            nodes.join(by_phone, "phone_key", "left")
            .join(by_name, "name_key", "left")
            .select(
                "customer_id", "phone_key", "name_key", new_label.alias("label"), (new_label < F.col("label")).alias("_changed")
            )
            .checkpoint()
        )
        changed = not updated.where(F.col("_changed")).isEmpty()
        nodes = updated.drop("_changed")
        if not changed:
            break
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return nodes.join(sizes, "label").select("customer_id", F.col("label").alias("group_id"), "group_size")


def customer_golden_records(shoppers: DataFrame, sums: DataFrame) -> DataFrame:
    """One record per person: merged contact details and what all the person's ids bought.

    ``sums`` has ``lines`` and ``total_sales`` by ``customer_id``. Each detail
    comes from the record with the latest joining date that has it, of several
    the one with the largest id; records without a date come last.
    """
    groups = customer_duplicate_groups(shoppers).select("customer_id", "group_id")
    newest = F.struct(F.coalesce("customer_joining_date", F.lit("0001-01-01").cast("date")), F.col("customer_id"))
    detail = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), newest)).alias(c)
    return (
        shoppers.join(groups, "customer_id", "left")
        .join(sums.groupBy("customer_id").agg(F.sum("lines").alias("lines"), F.sum("total_sales").alias("total_sales")), "customer_id", "left")
        .groupBy(F.coalesce("group_id", "customer_id").alias("person_id"))
        .agg(
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
            *map(detail, ("first_name", "last_name", "address", "pincode", "phone_number")),
            F.min("customer_joining_date").alias("customer_joining_date"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.sum("total_sales").cast(MONEY).alias("total_sales"),
        )
    )


# Reference SQL (DuckDB): walks the links from every customer to all others of the same person.
PERSONS_SQL = """
keyed AS (
  SELECT customer_id, nullif(nullif(replace(phone_number, ' ', ''), ''), '0000000000') AS phone,
         [lower(trim(first_name)), lower(trim(last_name)), pincode] AS names
  FROM shoppers
),
links AS (
  SELECT a.customer_id AS a, b.customer_id AS b FROM keyed a JOIN keyed b ON a.phone = b.phone
  UNION SELECT a.customer_id, b.customer_id FROM keyed a JOIN keyed b ON a.names = b.names
  WHERE a.names[1] IS NOT NULL AND a.names[2] IS NOT NULL AND a.names[3] IS NOT NULL
),
reached(a, b) AS (
  SELECT customer_id, customer_id FROM shoppers UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
),
persons AS (SELECT a AS customer_id, min(b) AS person_id FROM reached GROUP BY a)
"""

# The contact details are left out: which record supplies them is a rule of the job, tested on its own.
CUSTOMER_GOLDEN_RECORDS_SQL = on_enriched("WITH RECURSIVE " + PERSONS_SQL.strip() + """,
sums AS (SELECT customer_id, count(*) AS lines, sum(total_cost) AS total FROM enriched GROUP BY customer_id)
SELECT p.person_id, list(p.customer_id ORDER BY p.customer_id) AS customer_ids, min(c.customer_joining_date) AS customer_joining_date,
       coalesce(sum(s.lines), 0) AS lines, sum(s.total) AS total_sales
FROM persons p JOIN shoppers c ON p.customer_id = c.customer_id LEFT JOIN sums s ON p.customer_id = s.customer_id
GROUP BY p.person_id
""")
