r"""Repairing the structure of conversations with the fewest edits.

A sound conversation has an optional system message, then turns of the user and
the assistant, each with text of its own.  Messages are kept, given another role
or deleted, and empty ones are inserted, at the costs below; of equally cheap
repairs the one whose edits spell the least word (D, I, K, R) is taken.

What a repair costs depends only on each message's role and fault, one letter per
message.  Many conversations share whole passages of such letters, so all of them
are compressed with one grammar: round by round, frequent pairs of letters become
new letters (Re-Pair).  Each letter of the grammar has one small matrix: the
cheapest cost of its passage from each state of the pattern to each other.  A
rule's matrix is the min-plus product of its two halves' matrices.  It remembers
in which state the halves meet, and so the audit of a passage is a rope: it is
spelled out only where a repair uses it.

Messages are put in order by one distributed sort of short keys, so a conversation
with a third of all messages is read, counted and written by many tasks.  Only its
letters, one or two per message, meet in one place, as its audit must.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.skew import join_per_key
from marketlens.session import checkpoint_root

#: Costs of an edit; an unfinished message that stays costs UNFINISHED more.
REROLE, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1
#: Places in the sorted messages are grouped by so many bits.
BLOCK_BITS = 12
#: Share of all pairs of letters that a pair needs for a rule, and the most rules a round.
LEAST_SHARE, RULES_A_ROUND = 0.002, 200
FIRST_RULE = 0xE000  # Unicode's first private character; rules are single characters
LAST_RULE = 0xF8FF

# States of the pattern: nothing yet, after the system message, after the user, after the assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
_NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Inserted messages between two states; going round for nothing is never cheapest.
_INSERTS = {(START, USER): 1, (START, ASSISTANT): 2, (SYSTEM, USER): 1, (SYSTEM, ASSISTANT): 2, (USER, ASSISTANT): 1, (ASSISTANT, USER): 1}
_SPACE = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Passage:
    """One letter of the grammar.

    ``best`` maps ``(state before, state after)`` to ``(cost, rank, how)``.  Ranks order
    the audits of a passage by spelling.  Every audit ends with the edit of the
    passage's last message, so none is the start of another, and ranks alone
    order audits that are put together from passages.  ``how`` is the audit itself for a
    single message, and for a rule the state in which its halves meet.
    """

    best: dict[tuple[int, int], tuple[int, int, str | int]]
    halves: tuple[str, str] | None = None


def _ranked(found: dict[tuple[int, int], tuple]) -> dict[tuple[int, int], tuple]:
    """Replace each ``(cost, key, how)``'s key by its rank."""
    ranks = {key: i for i, key in enumerate(sorted({key for _, key, _ in found.values()}))}
    return {states: (cost, ranks[key], how) for states, (cost, key, how) in found.items()}


def message_passage(letter: str) -> Passage:
    """The edits of one message: x must go; s, u, a and o (other roles) may stay; capitals are unfinished."""
    found = {}
    for before in STATES:
        for state in STATES:
            inserted = "I" * _INSERTS.get((before, state), 0)
            if not inserted and before != state:
                continue
            edits = [("D", DELETE, state)]
            if letter != "x":
                extra = UNFINISHED * letter.isupper()
                edits += [("K", extra, _NEXT.get(letter.lower(), {}).get(state))]
                edits += [("R", extra + REROLE, _NEXT[role].get(state)) for role in "ua"]
            for edit, cost, after in edits:
                if after is not None:
                    option = (len(inserted) * INSERT + cost, inserted + edit, inserted + edit)
                    found[before, after] = min(found.get((before, after), option), option)
    return Passage(_ranked(found))


def joined_passage(left: str, right: str, passages: dict[str, Passage]) -> Passage:
    """The min-plus product of two passages."""
    found, (a, b) = {}, (passages[left].best, passages[right].best)
    for (before, middle), (cost, rank, _) in a.items():
        for after in STATES:
            if (middle, after) in b:
                more, next_rank, _ = b[middle, after]
                option = (cost + more, (rank, next_rank), middle)
                found[before, after] = min(found.get((before, after), option), option)
    return Passage(_ranked(found), (left, right))


def all_passages(rules: list[tuple[str, str]]) -> dict[str, Passage]:
    """Passages of all letters: of single messages, then of each rule, which uses earlier ones."""
    passages = {letter: message_passage(letter) for letter in "xsuaoSUAO"}
    for i, pair in enumerate(rules):
        passages[chr(FIRST_RULE + i)] = joined_passage(*pair, passages)
    return passages


def spell(letter: str, before: int, after: int, passages: dict[str, Passage]) -> str:
    """The audit of a passage, read off its rope."""
    out, ahead = [], [(letter, before, after)]
    while ahead:
        letter, before, after = ahead.pop()
        how = passages[letter].best[before, after][2]
        if passages[letter].halves is None:
            out.append(how)
        else:
            left, right = passages[letter].halves
            ahead += [(right, how, after), (left, before, how)]
    return "".join(out)


def cheapest(letters: str, passages: dict[str, Passage]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a whole conversation."""
    here, trail = {START: (0, 0)}, []
    for letter in letters:
        found = {}
        for (before, after), (cost, rank, _) in passages[letter].best.items():
            if before in here:
                option = (here[before][0] + cost, (here[before][1], rank), before)
                found[after] = min(found.get(after, option), option)
        ranks = {key: i for i, key in enumerate(sorted({key for _, key, _ in found.values()}))}
        here = {state: (cost, ranks[key]) for state, (cost, key, _) in found.items()}
        trail.append({state: before for state, (_, _, before) in found.items()})
    missing = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
    cost, _, state = min((cost + INSERT * missing[state], rank, state) for state, (cost, rank) in here.items())
    audit = ["I" * missing[state]]
    for letter, before in zip(reversed(letters), reversed(trail)):
        audit.append(spell(letter, before[state], state, passages))
        state = before[state]
    return cost, "".join(reversed(audit))


def learn_rules(sequences: DataFrame) -> list[tuple[str, str]]:
    """Re-Pair over the column ``letters`` of all rows.

    A round takes the most frequent pairs, as long as none shares a letter with
    another on touching sides, so each replaces all of its places.  Rounds go on while
    pairs are frequent.  A rule only saves work: without it results are the same.
    """
    rules, rows = [], sequences.groupBy("letters").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    while FIRST_RULE + len(rules) + RULES_A_ROUND <= LAST_RULE:
        pairs = (rows.select("n", F.explode(F.regexp_extract_all("letters", F.lit("(?=(..))"), 1)).alias("pair"))
                 .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("all", F.sum("n").over(Window.partitionBy()))
                 .where(F.col("n") >= F.greatest(F.lit(2), F.col("all") * LEAST_SHARE)).orderBy(F.desc("n"), "pair").limit(RULES_A_ROUND))
        chosen, lefts, rights = [], set(), set()
        for pair in (r.pair for r in pairs.collect()):
            if pair[0] not in rights and pair[1] not in lefts:
                chosen.append(pair)
                lefts.add(pair[0])
                rights.add(pair[1])
        if not chosen:
            return rules
        letters = F.col("letters")
        for pair in chosen:
            letters = F.replace(letters, F.lit(pair), F.lit(chr(FIRST_RULE + len(rules))))
            rules.append((pair[0], pair[1]))
        rows = rows.withColumn("letters", letters).checkpoint()
    return rules


def _ordered(messages: DataFrame) -> DataFrame:
    """One short row per message, with its ``place`` in the order of all messages and its ``letter``."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    last = F.substring(F.rtrim(text, F.lit(_SPACE)), -1, 1)
    short = messages.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, 64).alias("_begins"), message_key().alias("message"),
                            (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("unfinished"))
    # The checkpoint keeps the order that places come from.
    placed = (short.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "_begins", "message").drop("_begins").checkpoint()
              .withColumn("place", F.monotonically_increasing_id()))
    repeated = (placed.where("not blank").groupBy("message").agg(F.min("place").alias("_first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").drop("n"))
    duplicate = ~F.col("blank") & F.coalesce(F.col("place") > F.col("_first"), F.lit(False))
    initial = F.substring("role", 1, 1)
    kept = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (join_per_key(placed, repeated, "message", "place", "left").withColumn("duplicate", duplicate).drop("_first")
            .withColumn("unfinished", F.col("unfinished") & ~F.col("blank") & ~F.col("duplicate"))
            .withColumn("letter", F.when(F.col("blank") | F.col("duplicate"), "x").when(F.col("unfinished"), F.upper(kept)).otherwise(kept)))


def message_key():
    """16 bytes that stand for a conversation's role and text; lengths tell apart where they end."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("conv_id", "role", "text")]
    return F.unhex(F.md5(F.concat(parts[0], F.lit(":"), F.length(parts[1]).cast("string"), F.lit(":"), *parts[1:]).cast("binary")))


def _letters_by_conversation(ordered: DataFrame) -> DataFrame:
    """Per conversation its letters, the initials of its roles, where its rows stand, and its faults."""
    in_order = F.sort_array(F.collect_list(F.struct("place", "letter", F.rpad(F.substring("role", 1, 1), 1, "-").alias("initial"))))
    faults = [F.sum(F.col(f).cast("long")).alias(f) for f in ("blank", "duplicate", "unfinished")]
    blocks = (ordered.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("_block")).agg(in_order.alias("rows"), *faults)
              .select("conv_id", "blank", "duplicate", "unfinished",
                      F.struct(F.col("rows")[0]["place"].alias("start"), F.array_join("rows.letter", "").alias("letters"),
                               F.array_join("rows.initial", "").alias("initials")).alias("block")))
    turns = ordered.groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    whole = (blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list("block")).alias("blocks"), *[F.sum(f).alias(f) for f in ("blank", "duplicate", "unfinished")])
             .withColumn("letters", F.array_join("blocks.letters", "")).withColumn("initials", F.array_join("blocks.initials", "")))
    legal = F.size(F.regexp_extract_all("initials", F.lit("(?=(su|ua|au))"), 1))
    return (whole.join(turns.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
            .withColumn("illegal", (F.length("initials") - 1 - legal).cast("long"))
            .withColumn("blocks", F.transform("blocks", lambda b: F.struct(b["start"].alias("start"), F.length(b["letters"]).alias("n")))).drop("initials"))


def _repairs(rules: list[tuple[str, str]]):
    """A function on Arrow batches that adds the cost and the audit of each conversation's ``letters``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = all_passages(rules)

        @lru_cache(maxsize=10_000)
        def solved(letters: str) -> tuple[int, str]:
            for i, pair in enumerate(rules):
                letters = letters.replace("".join(pair), chr(FIRST_RULE + i))
            return cheapest(letters, passages)

        for batch in batches:
            cost, audit = zip(*map(solved, batch.column("letters").to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                                             names=[*batch.schema.names, "cost", "audit"])

    return run


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The messages of each repaired conversation: their line, the place that their text comes from, and a new role if any."""
    for batch in batches:
        of, lines, places, roles = [], [], [], []
        for i, (letters, audit, blocks) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("letters", "audit", "blocks")))):
            source = (place for b in blocks for place in range(b["start"], b["start"] + b["n"]))
            row, role, line = iter(letters), "user", 0
            for edit in audit:
                letter, place = (None, None) if edit == "I" else (next(row), next(source))
                if edit == "D":
                    continue
                of.append(i)
                lines.append(line)
                places.append(place)
                roles.append(None if edit == "K" else role)
                line += 1
                if edit != "K" or letter not in "sS":
                    role = "assistant" if role == "user" else "user"
        yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(of, pa.int64())), pa.array(lines, pa.int64()),
                                          pa.array(places, pa.int64()), pa.array(roles, pa.string())], names=["conv_id", "line", "place", "new_role"])


def repair(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the messages of the repaired conversations.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are not carried over.  They stand in order of ``turn``, null first, and equal turns by
    role, then text.  Null roles and texts are empty.  A message's first fault counts: blank (only white
    space), duplicate (role and text occur earlier in the conversation), or
    unfinished (its last sign isn't one of ``.!?``).  Blank messages and
    duplicates are always deleted.  Messages with a null ``conv_id`` are one conversation.

    The report has ``gaps`` (missing turn numbers), the numbers of ``blank``,
    ``duplicate`` and ``unfinished`` messages, ``illegal`` (neighbours whose roles
    can't follow each other), and the ``cost`` and ``audit`` of the repair.  The
    messages are ``(conv_id, line, role, text)``, with lines from 0; a
    conversation of which nothing is left has none.
    """
    checkpoint_root(messages.sparkSession)
    ordered = _ordered(messages)
    letters = _letters_by_conversation(ordered).checkpoint()
    schema = letters.withColumn("cost", F.lit(0).cast("long")).withColumn("audit", F.lit("")).schema
    solved = letters.mapInArrow(_repairs(learn_rules(letters)), schema).checkpoint()
    report = solved.select("conv_id", "gaps", "blank", "duplicate", "unfinished", "illegal", "cost", "audit")
    lines = solved.select("conv_id", "letters", "audit", "blocks").mapInArrow(
        _lines, f"conv_id {dict(messages.dtypes)['conv_id']}, line long, place long, new_role string")
    texts = messages.groupBy(message_key().alias("message")).agg(F.first(F.coalesce("text", F.lit(""))).alias("text"))
    kept = (lines.where("place is not null").join(ordered.select("place", "message", "role"), "place").join(texts, "message")
            .select("conv_id", "line", F.coalesce("new_role", "role").alias("role"), "text"))
    inserted = lines.where("place is null").select("conv_id", "line", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, kept.unionByName(inserted)
