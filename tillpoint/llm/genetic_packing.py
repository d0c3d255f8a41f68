"""Packing documents into training sequences of fixed length with a grouping genetic algorithm.

Documents become runs of token ids; only those longer than a sequence are cut. The pieces are dealt into
blocks of bounded size. Each block starts from best-fit decreasing, and where that needs more sequences than
the token count allows, islands of solutions evolve it: a child takes over whole well-filled sequences of
one parent, drops those of the other that repeat a piece, and best-fits the displaced pieces. After every
epoch each island passes its best solution on to the next one. Sequences that are full from the start stay as
they are. The emptiest sequence of every block is opened again, and these pieces are packed together in further
rounds.
"""

from __future__ import annotations

import os
import random
import zlib
from bisect import bisect_right, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillpoint.llm.texts import per_text
from tillpoint.llm.word_tokens import word_tokens
from tillpoint.session import work_root

END_OF_DOCUMENT = 1
BLOCK_PIECES = 4096
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 4, 2, 40, 10


def token_pieces(text: Column | str, tokenizer: str, capacity: int) -> Column:
    """The document's token ids and an end mark, cut where a sequence is full."""
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def pieces(text: bytes | None) -> tuple:
        ids = word_tokens(tokenizer).ids(text or b"") + end
        step = 4 * capacity
        return ([(at // step, at // 4, len(ids[at:at + step]) // 4, zlib.crc32(ids[at:at + step]))
                 for at in range(0, len(ids), step)],)

    return per_text("pieces array<struct<piece:int,start:long,length:long,ids_crc32:long>>", pieces)(text)["pieces"]


class Sequences:
    """A solution under construction: the sequence of each piece, with the open ones found by room."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.members: list[list[int]] = []
        self.by_room: dict[int, list[int]] = {}
        self.rooms = 0  # bit r is set while a sequence with room r is open

    def add(self, members: list[int]) -> None:
        self.members.append(members)
        self._open(self.capacity - sum(self.lengths[i] for i in members), len(self.members) - 1)

    def _open(self, room: int, number: int) -> None:
        self.by_room.setdefault(room, []).append(number)
        self.rooms |= 1 << room

    def best_fit(self, pieces) -> Sequences:
        """Puts each piece, longest first, where the least room is left over."""
        for piece in sorted(pieces, key=lambda i: -self.lengths[i]):
            size = self.lengths[piece]
            fitting = self.rooms >> size
            if not fitting:
                self.add([piece])
                continue
            room = size + (fitting & -fitting).bit_length() - 1
            number = self.by_room[room].pop()
            if not self.by_room[room]:
                self.rooms &= ~(1 << room)
            self.members[number].append(piece)
            self._open(room - size, number)
        return self

    def fill(self, members: list[int]) -> int:
        return sum(self.lengths[i] for i in members)

    def quality(self) -> tuple[int, int]:
        """Fewer sequences first, then fuller ones."""
        return len(self.members), -sum(self.fill(m) ** 2 for m in self.members)


def exchange(groups: list[list[int]], loose: list[int], lengths: list[int], capacity: int) -> list[int]:
    """Swaps a piece of each sequence for the loose one that fills it best; returns what is loose then."""
    loose = sorted((lengths[i], i) for i in loose)
    for members in groups:
        room, best = capacity - sum(lengths[i] for i in members), None
        for place, piece in enumerate(members if room and loose else ()):
            at = bisect_right(loose, (lengths[piece] + room, len(lengths))) - 1
            gain = loose[at][0] - lengths[piece] if at >= 0 else 0
            if gain > (best[0] if best else 0):
                best = gain, place, at
        if best:
            _, place, at = best
            _, piece = loose.pop(at)
            insort(loose, (lengths[members[place]], members[place]))
            members[place] = piece
    return [i for _, i in loose]


def crossover(one: Sequences, other: Sequences, chance: random.Random) -> Sequences:
    """A child of ``other`` with about half of the well-filled sequences of ``one``, and a few of the rest
    taken apart."""
    fullest = sorted(one.members, key=one.fill, reverse=True)[:max(1, len(one.members) * 3 // 4)]
    groups = [list(m) for m in fullest if chance.random() < 0.5]
    taken, displaced = {i for m in groups for i in m}, []
    for members in other.members:
        whole = other.fill(members) == other.capacity or chance.random() < 0.8
        if whole and taken.isdisjoint(members):
            groups.append(list(members))
        else:
            displaced += [i for i in members if i not in taken]
    displaced = exchange(groups, displaced, one.lengths, one.capacity)
    child = Sequences(one.lengths, one.capacity)
    for members in groups:
        child.add(members)
    return child.best_fit(displaced)


def evolve(lengths: list[int], elites: list[list[list[int]]], capacity: int, seed: int) -> list[list[list[int]]]:
    """The two best solutions after some generations, starting from ``elites``. Full sequences that all of these
    have in common stay."""
    full = set.intersection(*[{tuple(sorted(m)) for m in members if sum(lengths[i] for i in m) == capacity} for members in elites])
    rest = sorted(set(range(len(lengths))) - {i for members in full for i in members})
    place = {piece: at for at, piece in enumerate(rest)}
    elites = [[[place[i] for i in m] for m in members if tuple(sorted(m)) not in full] for members in elites]
    found = _evolve([lengths[i] for i in rest], elites, capacity, seed)
    return [[list(m) for m in full] + [[rest[i] for i in m] for m in members] for members in found]


def _evolve(lengths: list[int], elites: list[list[list[int]]], capacity: int, seed: int) -> list[list[list[int]]]:
    chance, fewest = random.Random(seed), -(-sum(lengths) // capacity)
    population = []
    for members in elites:
        population.append(Sequences(lengths, capacity))
        for sequence in members:
            population[-1].add(list(sequence))
    while len(population) < POPULATION:  # loosen some sequences of a known solution
        start, loose = Sequences(lengths, capacity), []
        for members in chance.choice(population[:len(elites)]).members:
            if chance.random() < 0.3:
                loose += members
            else:
                start.add(list(members))
        population.append(start.best_fit(loose))
    for _ in range(GENERATIONS):
        population.sort(key=Sequences.quality)
        if len(population[0].members) <= fewest:
            break
        parents = population[:POPULATION // 2]
        population = parents + [crossover(*chance.sample(parents, 2), chance) for _ in range(POPULATION - len(parents))]
    return [s.members for s in sorted(population, key=Sequences.quality)[:2]]


def _evolve_islands(capacity: int):
    @arrow_udf("array<array<array<int>>>")
    def islands(lengths: pa.Array, elites: pa.Array, seed: pa.Array) -> pa.Array:
        rows = zip(lengths.to_pylist(), elites.to_pylist(), seed.to_pylist())
        return pa.array([evolve(*row[:2], capacity, row[2]) for row in rows], pa.list_(pa.list_(pa.list_(pa.int32()))))

    return islands


def _first_solution(capacity: int):
    @arrow_udf("array<array<int>>")
    def solution(lengths: pa.Array) -> pa.Array:
        return pa.array([Sequences(x, capacity).best_fit(range(len(x))).members for x in lengths.to_pylist()],
                        pa.list_(pa.list_(pa.int32())))

    return solution


def improve_blocks(blocks: DataFrame, capacity: int) -> DataFrame:
    """``block`` and its best ``evolved`` solution, from ``blocks`` (``block``, ``lengths``, ``solution``)."""
    state = blocks.select("block", "lengths", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
                          F.array("solution").alias("elites"))
    step, tasks = _evolve_islands(capacity), max(1, blocks.count() * ISLANDS)
    for epoch in range(EPOCHS):
        state = state.repartition(tasks, "block", "island")  # small rows, but much work on each
        evolved = state.select("block", "lengths", "island", step(
            "lengths", "elites", F.xxhash64("block", "island", F.lit(epoch))).alias("elites"))
        together = evolved.groupBy("block").agg(
            F.first("lengths").alias("lengths"), F.sort_array(F.collect_list(F.struct("island", "elites"))).alias("all"))
        neighbour = (F.col("island") + ISLANDS - 1) % ISLANDS
        state = together.select(
            "block", "lengths", "all", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        ).withColumn("elites", F.concat(
            F.col("all")[F.col("island")]["elites"], F.slice(F.col("all")[neighbour]["elites"], 1, 1)))
    best = F.array_min(F.transform(F.flatten(F.col("all")["elites"]), lambda s: F.struct(F.size(s).alias("n"), s.alias("s"))))
    return together.select("block", best["s"].alias("evolved"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """One row per piece of every document (``doc_id``, ``text``): ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and the ``offset`` in that sequence.

    Missing texts count as empty and still have their end mark. ``tokenizer`` is the path of a tokenizer
    file that every executor can read.
    """
    work_root(docs.sparkSession)
    pieces = docs.select("doc_id", F.inline(token_pieces("text", tokenizer, capacity))).checkpoint()
    pieces = pieces.withColumn("item", F.monotonically_increasing_id())  # stable: the checkpoint fixes the order
    part = F.col("length") < capacity
    names = ["item", "doc_id", "piece", "start", "length", "ids_crc32"]
    packed = pieces.where(~part).select(*names[1:], (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    loose, n, more, rounds = pieces.where(part).select(names), pieces.where(part).count(), True, 0
    while more:
        solved = _solve_blocks(loose, -(-n // BLOCK_PIECES), rounds, capacity)
        last = solved.agg(F.count("*").alias("blocks"), F.sum(F.size(F.element_at("solution", -1))).alias("pieces")).first()
        more = last["blocks"] > 1 and 2 * last["pieces"] <= n
        kept = F.slice("solution", F.lit(1), F.size("solution") - int(more))
        places = _place_pieces()(kept, F.col("lengths")).alias("place")
        placed = solved.select("block", F.inline(F.arrays_zip("items", places)))
        packed = packed.union(placed.where("place is not null").select(
            *[f"items.{name}" for name in names[1:]],
            ((F.lit(rounds) * (1 << 36) + F.col("block")) * (1 << 20) + F.col("place.sequence")).alias("sequence_id"), "place.offset"))
        loose, n, rounds = placed.where("place is null").select("items.*"), last["pieces"], rounds + 1
    return packed


def _solve_blocks(pieces: DataFrame, n_blocks: int, seed: int, capacity: int) -> DataFrame:
    """``pieces`` dealt into blocks, with the best ``solution`` found for each, its emptiest sequence last."""
    blocks = pieces.groupBy(F.pmod(F.xxhash64("item", F.lit(seed)), F.lit(max(1, n_blocks))).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct(*pieces.columns))).alias("items"))
    lengths = F.transform("items", lambda i: i["length"].cast("int"))
    blocks = blocks.withColumn("lengths", lengths).withColumn("solution", _first_solution(capacity)("lengths")).checkpoint()
    tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, length: total + length)
    unsolved = blocks.where(F.size("solution") > F.ceil(tokens / capacity))
    solved = blocks if unsolved.isEmpty() else blocks.join(improve_blocks(unsolved, capacity), "block", "left").withColumn(
        "solution", F.coalesce("evolved", "solution"))
    fill = lambda members: F.aggregate(members, F.lit(0), lambda total, i: total + F.col("lengths")[i])
    by_fill = F.array_sort(F.transform("solution", lambda m: F.struct((-fill(m)).alias("room"), m.alias("members"))))
    return solved.select("block", "items", "lengths", F.transform(by_fill, lambda s: s["members"]).alias("solution")).checkpoint()


def _places(solution: pa.Array, lengths: pa.Array) -> pa.Array:
    """The sequence and offset of each piece, in the order of the lengths; none for pieces that no sequence has."""
    found = []
    for sequences, sizes in zip(solution.to_pylist(), lengths.to_pylist()):
        places = [None] * len(sizes)
        for number, members in enumerate(sequences):
            offset = 0
            for piece in members:
                places[piece] = (number, offset)
                offset += sizes[piece]
        found.append(places)
    return pa.array(found, pa.list_(pa.struct([("sequence", pa.int32()), ("offset", pa.int64())])))


def _place_pieces():
    return arrow_udf(_places, "array<struct<sequence:int,offset:long>>")


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder's table packed into sequences of 4096 tokens, with the tokenizer file that
    lies in the folder ``TOKENIZER_DIR`` of the environment."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
