"""Networks of accounts linked by transfers: components, reach, cycles, distance.

An account is the verbatim pair (account id, bank), held as a struct column
``node`` so that it joins, groups and orders as one value (struct order is
account id, then bank, in code-point order). A transfer is a directed link
from sender to receiver.

Every algorithm here is a loop of joins and aggregations over link and
frontier tables, so each round is an ordinary shuffle spread over the
cluster; nothing is collected. Lineage is cut after every round with a
reliable checkpoint in the shared folder named by ``spark.checkpoint.dir``,
so a lost executor costs one round, not the whole loop. Hub accounts only
ever meet partially aggregated rows or joins whose output is part of the
answer; no step lists all pairs of a hub's neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_space
from ledgerlens.operators.investigate import clean_cases, in_case_window
from ledgerlens.session import fresh_dir, shared_dir

NODE_FIELDS = ("account_id", "bank")


def node(account: str | Column, bank: str | Column) -> Column:
    """Struct (account_id, bank) naming one account."""
    a = F.col(account) if isinstance(account, str) else account
    b = F.col(bank) if isinstance(bank, str) else bank
    return F.struct(a.alias("account_id"), b.alias("bank"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and drop its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new Parquet table in the shared folder and read back.

    Takes a fraction of a checkpoint's disk, and Spark knows its size when it plans joins.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def linked_rows(tx: DataFrame, flagged_only: bool = True) -> DataFrame:
    """Ledger rows usable as links: all four account fields present.

    With ``flagged_only`` only rows labelled true are kept; a null label is
    not a link.
    """
    ends = [F.col(c).isNotNull() for c in ("from_account", "from_bank", "to_account", "to_bank")]
    cond = ends[0] & ends[1] & ends[2] & ends[3]
    if flagged_only:
        cond = cond & F.coalesce(F.col("is_laundering"), F.lit(False))
    return tx.where(cond)


def directed_links(tx: DataFrame, flagged_only: bool = True) -> DataFrame:
    """Distinct directed links ``src -> dst`` between different accounts."""
    rows = linked_rows(tx, flagged_only)
    return (
        rows.select(node("from_account", "from_bank").alias("src"), node("to_account", "to_bank").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def link_ends(tx: DataFrame, flagged_only: bool = True) -> DataFrame:
    """Every account that is sender or receiver of a usable row, once."""
    rows = linked_rows(tx, flagged_only)
    return (
        rows.select(node("from_account", "from_bank").alias("node"))
        .unionByName(rows.select(node("to_account", "to_bank").alias("node")))
        .distinct()
    )


# Connected components.


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the least of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (
        both.join(least, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    spokes = down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return spokes.unionByName(least.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every node has at most one link and every link ends at a root.

    One aggregation over both ends: no node may start two links, and no
    node may both start and end one.
    """
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("starts"), F.lit(0).alias("ends")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))
    )
    per_node = ends.groupBy("node").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    return per_node.where((F.col("starts") > 1) | ((F.col("starts") > 0) & (F.col("ends") > 0))).isEmpty()


def component_labels(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node's component root, the component's least node.

    ``links`` has struct columns ``src``, ``dst`` (direction is ignored);
    ``nodes`` has ``node`` and must include every link end. Alternates the
    large-star and small-star steps of Kiveris et al. (2014), which converge
    in O(log^2 n) rounds and keep every round a plain shuffle, until the links
    form one star per component. Returns ``node``, ``root``.
    """
    edges = cut_lineage(
        links.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v")).distinct()
    )
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    roots = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def _components(tx: DataFrame) -> DataFrame:
    """``node``, ``root``, ``size`` for every end of a flagged link."""
    labels = cut_lineage(component_labels(directed_links(tx), link_ends(tx)))
    sizes = labels.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "root").select("node", "root", "size")


def laundering_components(tx: DataFrame) -> DataFrame:
    """Accounts grouped into networks linked by flagged transfers, any direction.

    One row per account at either end of a flagged row with all four account
    fields: the account, its network's least member and the network's size.
    """
    comp = _components(tx)
    return comp.select(
        F.col("node.account_id").alias("account_id"),
        F.col("node.bank").alias("bank"),
        F.col("root.account_id").alias("component_account"),
        F.col("root.bank").alias("component_bank"),
        F.col("size").cast("bigint").alias("component_size"),
    )


def component_summary(tx: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Per network of at least ``min_accounts``: members, flagged rows, volume, time span.

    Every flagged linking row counts, repeated rows and self-transfers
    included; both ends of a row share a network, so rows join on the sender.
    """
    comp = _components(tx).where(F.col("size") >= min_accounts)
    rows = linked_rows(tx).select(
        node("from_account", "from_bank").alias("node"), "amount_paid", "transaction_ts"
    )
    return (
        rows.join(comp, "node")
        .groupBy("root")
        .agg(
            F.max("size").cast("bigint").alias("accounts"),
            F.count(F.lit(1)).cast("bigint").alias("flagged_transfers"),
            F.sum("amount_paid").cast("decimal(38,2)").alias("flagged_volume_usd"),
            F.min("transaction_ts").alias("first_txn"),
            F.max("transaction_ts").alias("last_txn"),
        )
        .select(
            F.col("root.account_id").alias("component_account"),
            F.col("root.bank").alias("component_bank"),
            "accounts",
            "flagged_transfers",
            "flagged_volume_usd",
            "first_txn",
            "last_txn",
        )
    )


# Reach along directed flagged links.


def reach(links: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Nodes reachable from each source in 1..``max_hops`` steps along links.

    ``links``: ``src``, ``dst``; ``sources``: ``source``. Breadth-first, one
    join per step, with nodes already reached dropped by an anti-join so each
    (source, node) pair keeps its least step count. Returns ``source``,
    ``node``, ``hops``; the source itself is never listed.
    """
    seen = cut_lineage(sources.distinct().select("source", F.col("source").alias("node"), F.lit(0).alias("hops")))
    frontier = seen
    for step in range(1, max_hops + 1):
        stepped = (
            frontier.join(links, frontier["node"] == links["src"])
            .select("source", F.col("dst").alias("node"))
            .distinct()
        )
        fresh = cut_lineage(stepped.join(seen, ["source", "node"], "left_anti").withColumn("hops", F.lit(step)))
        if fresh.isEmpty():
            break
        seen = cut_lineage(seen.unionByName(fresh))
        frontier = fresh
    return seen.where(F.col("hops") > 0)


def multi_hop_exposure(tx: DataFrame, cases: DataFrame, max_hops: int = 3) -> DataFrame:
    """Accounts each case account paid, directly or through up to ``max_hops`` flagged links.

    The case account is the request's account id and bank without
    surrounding white space; date windows do not apply. Each distinct case
    account is traced once and the result is joined back to every case that
    names it.
    """
    asked = cases.select("case_id", node(strip_space("account_id"), strip_space("bank")).alias("source"))
    reached = reach(directed_links(tx), asked.select("source"), max_hops)
    return asked.join(reached, "source").select(
        F.col("case_id").cast("bigint").alias("case_id"),
        F.col("node.account_id").alias("account_id"),
        F.col("node.bank").alias("bank"),
        F.col("hops").cast("int").alias("hops"),
    )


# Distance to the nearest flagged account.


def distance_to_flagged(tx: DataFrame, max_hops: int = 4) -> DataFrame:
    """Links from each account to the nearest account with a flagged transfer.

    All rows with four account fields link their ends, any label, ignoring
    direction. Seeds (ends of flagged rows) have 0; accounts further than
    ``max_hops`` links from every seed have null. A multi-source
    breadth-first search: one join and one anti-join per step.
    """
    pairs = directed_links(tx, flagged_only=False)
    adjacent = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    adjacent = cut_lineage(adjacent)
    seen = cut_lineage(link_ends(tx, flagged_only=True).select("node", F.lit(0).alias("hops")))
    frontier = seen
    for step in range(1, max_hops + 1):
        stepped = frontier.join(adjacent, frontier["node"] == adjacent["src"]).select(F.col("dst").alias("node")).distinct()
        fresh = cut_lineage(stepped.join(seen, "node", "left_anti").withColumn("hops", F.lit(step)))
        if fresh.isEmpty():
            break
        seen = cut_lineage(seen.unionByName(fresh))
        frontier = fresh
    return link_ends(tx, flagged_only=False).join(seen, "node", "left").select(
        F.col("node.account_id").alias("account_id"),
        F.col("node.bank").alias("bank"),
        F.col("hops").cast("int").alias("hops"),
    )


# Directed cycles of two to four accounts.


def _ranked_links(tx: DataFrame) -> DataFrame:
    """Directed flagged links with both ends replaced by a rank struct.

    The rank (degree, account id, bank) is a total order in which hubs come
    last; enumerating each cycle from its highest-ranked member bounds the
    number of partial paths by O(m^1.5) for m links.
    """
    links = directed_links(tx)
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    degree = both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("deg"))
    rank = degree.select(
        "node", F.struct("deg", F.col("node.account_id").alias("account_id"), F.col("node.bank").alias("bank")).alias("r")
    )
    return (
        links.join(rank.select(F.col("node").alias("src"), F.col("r").alias("rs")), "src")
        .join(rank.select(F.col("node").alias("dst"), F.col("r").alias("rt")), "dst")
        .select("rs", "rt")
    )


def _cycles_of(frame: DataFrame, members: list[str]) -> DataFrame:
    """One cycle per row of ``frame``: member texts rotated to start at the least."""
    keys = F.array(*[F.concat(F.col(f"{m}.account_id"), F.lit("@"), F.col(f"{m}.bank")) for m in members])
    n = len(members)
    return (
        frame.select(keys.alias("k"))
        .withColumn("p", F.array_position("k", F.array_min("k")).cast("int"))
        .select(
            F.array_join(F.expr(f"concat(slice(k, p, {n} - p + 1), slice(k, 1, p - 1))"), " > ").alias("cycle"),
            F.lit(n).cast("int").alias("cycle_length"),
        )
    )


def flagged_cycles(tx: DataFrame) -> DataFrame:
    """Directed cycles of 2 to 4 distinct accounts along distinct flagged links.

    Each cycle is found exactly once, from its highest-ranked member ``h``
    (ranked by degree): 2-cycles pair a link with its reverse; longer cycles
    grow from wedges ``h - a - b`` whose middle ``a`` and far end ``b`` rank
    below ``h``. A wedge is built at its middle from ``a``'s few higher-ranked
    neighbours times its neighbours, so no hub lists pairs of its own
    neighbours. A 3-cycle closes a forward wedge with the link ``b -> h``; a
    4-cycle joins a forward wedge ``h -> a -> b`` with a backward wedge
    ``b -> c -> h`` on ``(h, b)``, every match being a distinct cycle.
    """
    links = cut_lineage(_ranked_links(tx))
    # Neighbour view: x, y and whether x -> y and y -> x exist.
    seen_from = links.select(F.col("rs").alias("x"), F.col("rt").alias("y"), F.lit(True).alias("out"), F.lit(False).alias("inn"))
    seen_to = links.select(F.col("rt").alias("x"), F.col("rs").alias("y"), F.lit(False).alias("out"), F.lit(True).alias("inn"))
    adj = cut_lineage(
        seen_from.unionByName(seen_to).groupBy("x", "y").agg(F.max("out").alias("out"), F.max("inn").alias("inn"))
    )

    two = adj.where((F.col("y") < F.col("x")) & F.col("out") & F.col("inn")).select(
        F.col("x").alias("h"), F.col("y").alias("a")
    )

    up = adj.where(F.col("y") > F.col("x")).select(
        F.col("x").alias("a"), F.col("y").alias("h"), F.col("inn").alias("h_to_a"), F.col("out").alias("a_to_h")
    )
    side = adj.select(F.col("x").alias("a"), F.col("y").alias("b"), F.col("out").alias("a_to_b"), F.col("inn").alias("b_to_a"))
    wedges = (
        up.join(side, "a")
        .where((F.col("b") != F.col("h")) & (F.col("b") < F.col("h")))
        .select(
            "h",
            "a",
            "b",
            (F.col("h_to_a") & F.col("a_to_b")).alias("fwd"),
            (F.col("b_to_a") & F.col("a_to_h")).alias("bwd"),
        )
        .where(F.col("fwd") | F.col("bwd"))
    )
    wedges = cut_lineage(wedges)
    forward = wedges.where("fwd").select("h", "a", "b")
    backward = wedges.where("bwd").select("h", F.col("a").alias("c"), "b")

    closing = links.select(F.col("rs").alias("b"), F.col("rt").alias("h"))
    three = forward.join(closing, ["b", "h"])
    four = forward.join(backward, ["h", "b"]).where(F.col("a") != F.col("c"))

    return (
        _cycles_of(two, ["h", "a"])
        .unionByName(_cycles_of(three, ["h", "a", "b"]))
        .unionByName(_cycles_of(four, ["h", "a", "b", "c"]))
    )


# Case networks.


def case_network_report(tx: DataFrame, cases: DataFrame) -> DataFrame:
    """Per investigation request: the case account's flagged network and its activity in the case window.

    The case account (account id and bank without surrounding white space)
    is looked up among the networks of ``laundering_components``. Flagged
    rows sent from any member of that network are counted when their day
    falls inside the case's date window (no window counts every day). Rows
    are first cut to one per (network, day), so a large network shared by
    many cases joins the cases day by day, not row by row. An account in no
    flagged network gets null network columns, size 0 and zero activity.
    """
    comp = _components(tx)
    asked = clean_cases(cases).select(
        "case_id",
        node("case_account", "case_bank").alias("node"),
        "window_start",
        "window_end",
    )
    sent = linked_rows(tx).select(
        node("from_account", "from_bank").alias("node"),
        F.to_date("transaction_ts").alias("day"),
        "amount_paid",
    )
    per_day = (
        sent.join(comp.select("node", "root"), "node")
        .groupBy("root", "day")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("amount_paid").alias("_volume"))
    )
    located = asked.join(comp, "node", "left")
    activity = (
        located.select("case_id", "root", "window_start", "window_end")
        .join(per_day, "root")
        .where(in_case_window(F.col("day"), F.col("window_start"), F.col("window_end")))
        .groupBy("case_id")
        .agg(F.sum("_rows").alias("_rows"), F.sum("_volume").alias("_volume"))
    )
    return located.join(activity, "case_id", "left").select(
        F.col("case_id").cast("bigint").alias("case_id"),
        F.col("node.account_id").alias("account_id"),
        F.col("node.bank").alias("bank"),
        F.col("root.account_id").alias("component_account"),
        F.col("root.bank").alias("component_bank"),
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("component_size"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("flagged_transfers"),
        F.coalesce(F.col("_volume"), F.lit(0)).cast("decimal(38,2)").alias("flagged_volume_usd"),
    )
