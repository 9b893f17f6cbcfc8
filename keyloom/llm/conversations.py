"""Repairing the structure of conversations with the fewest changes.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Turns are kept, deleted or given another role, and empty ones
inserted; a Viterbi search finds the cheapest edits that end in a sound conversation.

The search reads a conversation turn by turn and holds one best path per state.
The paths form a tree of back pointers whose nodes count what refers to
them. As soon as all surviving paths share their first edits, these are final:
they are emitted and forgotten, so that memory holds only the undecided rest, however long
the conversation. Of equally cheap paths the alphabetically first wins, which is
decided by comparing their whole undecided rests.
"""

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyloom.llm.tokens import small_batches

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What may follow each state, by the initial of the next turn's role. A conversation may
# end at its start or after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}
ENDS = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}  # those that edits give
# What it takes at most to do as well from the first state as from the second: inserting the
# other side's turn, and deleting a system turn that only a conversation's start could keep.
CATCH_UP = {
    (ASSISTANT, START): DELETE_COST, (ASSISTANT, SYSTEM): 0,
    (USER, START): INSERT_COST + DELETE_COST, (USER, SYSTEM): INSERT_COST,
}

EDITS = ("conv_id long, place long, turn long, role string, text string, fault string, edit string, "
         "new_role string, cost long")
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(c.to_pylist() for c in batch.columns))


def as_batch(rows: list[tuple], fields: str) -> pa.RecordBatch:
    """``rows`` as a batch with the columns that ``fields`` declares."""
    names, kinds = zip(*(field.split() for field in fields.split(", ")))
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64() if kind == "long" else pa.string()) for c, kind in zip(columns, kinds)],
        names=list(names))


class Edit:
    """One edit of a path: a node of the tree of back pointers."""

    __slots__ = ("before", "letter", "length", "state", "refs", "next", "far")

    def __init__(self, before: "Edit | None", letter: str, state: int):
        self.before, self.letter, self.state = before, letter, state
        self.length = before.length + 1 if before else 0
        # An edit further back. The steps double, so that long paths are compared fast.
        self.far = self
        if before:
            far = before.far
            doubles = before.length - far.length == far.length - far.far.length
            self.far = far.far if doubles else before
        self.refs = 0           # paths that end here, and edits that follow
        self.next: list[Edit] = []
        if before:
            before.refs += 1
            before.next.append(self)

    def release(self) -> None:
        """Forget this edit, and those before it, once nothing refers to them."""
        node = self
        while node.refs == 0 and node.before:
            node.before.refs -= 1
            node.before.next.remove(node)
            node = node.before


def first_edits(node: Edit, length: int) -> Edit:
    """The node that ends the first ``length`` edits of ``node``."""
    while node.length > length:
        node = node.far if node.far.length >= length else node.before
    return node


def sorts_before(a: Edit, b: Edit) -> bool:
    """Whether the edits that lead to ``a`` come alphabetically before those to ``b``."""
    shorter = a.length < b.length
    a, b = first_edits(a, b.length), first_edits(b, a.length)
    if a is b:
        return shorter
    while a.before is not b.before:
        a, b = (a.before, b.before) if a.far is b.far else (a.far, b.far)
    return a.letter < b.letter


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.root = Edit(None, "", START)
        self.root.refs = 1
        self.paths: dict[int, tuple[int, Edit]] = {START: (0, self.root)}

    def _offer(self, paths: dict, state: int, cost: int, before: Edit, letter: str) -> bool:
        """Extend the path to ``before``, unless the one known for ``state`` is as good."""
        known = paths.get(state)
        if known and known[0] < cost:
            return False
        new = Edit(before, letter, state)
        if known and known[0] == cost and not sorts_before(new, known[1]):
            new.release()
            return False
        new.refs += 1
        paths[state] = (cost, new)
        if known:
            known[1].refs -= 1
            known[1].release()
        return True

    def _insert(self) -> None:
        """Let paths go on by inserted turns while that is cheaper."""
        waiting = deque(self.paths)
        while waiting:
            state = waiting.popleft()
            cost, node = self.paths[state]
            for initial in ROLES:
                to = NEXT[state].get(initial)
                if to is not None and self._offer(self.paths, to, cost + INSERT_COST, node, INSERT):
                    waiting.append(to)

    def add(self, initial: str, fault: str | None) -> None:
        """Read one turn."""
        self._insert()
        paths: dict[int, tuple[int, Edit]] = {}
        for state, (cost, node) in self.paths.items():
            self._offer(paths, state, cost + DELETE_COST, node, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            stays = cost + (TRUNCATED_COST if fault == TRUNCATED else 0)
            for role, to in NEXT[state].items():
                if role == initial:
                    self._offer(paths, to, stays, node, KEEP)
                elif role in ROLES:
                    self._offer(paths, to, stays + RENAME_COST, node, RENAME)
        for (better, state), cost in CATCH_UP.items():
            if better in paths and state in paths and paths[better][0] + cost < paths[state][0]:
                _, hopeless = paths.pop(state)
                hopeless.refs -= 1
                hopeless.release()
        self._replace(paths)

    def _replace(self, paths: dict[int, tuple[int, Edit]]) -> None:
        old, self.paths = self.paths, paths
        for _, node in old.values():
            node.refs -= 1
            node.release()

    def end(self) -> None:
        """Choose the best path that leaves a sound conversation."""
        self._insert()
        ends = [self.paths[state] for state in ENDS if state in self.paths]
        best = ends[0]
        for path in ends[1:]:
            if path[0] < best[0] or path[0] == best[0] and sorts_before(path[1], best[1]):
                best = path
        best[1].refs += 1
        self._replace({best[1].state: best})

    def decided(self) -> Iterator[tuple[str, int]]:
        """Letter and resulting state of the edits that all surviving paths share, each once."""
        while self.root.refs == 1 and self.root.next:
            self.root = self.root.next[0]
            self.root.before = None
            yield self.root.letter, self.root.state


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with their first ``fault``, sorted by conversation and turn within tasks.

    Blank: no character but white space. Duplicate: the same role and text earlier in the
    conversation. Truncated: the text does not end in a full stop, exclamation or
    question mark. Else null.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
        F.col("text").cast("string")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(F.coalesce(end, F.lit("")) == "", BLANK)
             .when(F.col("copy") > 1, DUPLICATE)
             .when(~end.isin(".", "!", "?"), TRUNCATED))
    # A null turn sorts first.
    return rows.withColumn("copy", F.row_number().over(copies)).withColumn("fault", fault).drop(
        "copy").sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in ``turns`` (conv_id, turn, role, text).

    One row per turn and per inserted turn, in order within tasks: ``place`` from 0,
    the turn as it was, its ``fault``, the ``edit`` (K keep, R rename the role, D delete,
    I insert), ``new_role`` after it (null if deleted) and its ``cost``. The repaired
    conversation is the rows with a new_role, by place; an inserted turn has an empty text.

    Turns are taken by turn, nulls first; equal ones by role, then text. Other columns are
    ignored. A null text is blank, a null role is no role. Rows with a null conv_id are
    one conversation.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, place = None, None, 0
        waiting: deque[tuple] = deque()  # turns whose edit is not decided yet
        out: list[tuple] = []

        def decide() -> None:
            nonlocal place
            for letter, state in repair.decided():
                if letter == INSERT:
                    role = ROLES["u" if state == USER else "a"]
                    out.append((current, place, None, None, "", None, letter, role, INSERT_COST))
                else:
                    turn, role, text, fault = waiting.popleft()
                    new_role, cost = role, 0
                    if letter == DELETE:
                        new_role, cost = None, DELETE_COST
                    elif letter == RENAME:
                        new_role, cost = ROLES["u" if state == USER else "a"], RENAME_COST
                    if letter != DELETE and fault == TRUNCATED:
                        cost += TRUNCATED_COST
                    out.append((current, place, turn, role, text, fault, letter, new_role, cost))
                place += 1

        for batch in small_batches(batches):
            for conv_id, turn, role, text, fault in rows_of(batch):
                if repair is None or conv_id != current:
                    if repair:
                        repair.end()
                        decide()
                    current, repair, place = conv_id, Repair(), 0
                waiting.append((turn, role, text, fault))
                repair.add((role or "")[:1], fault)
                decide()
            yield as_batch(out, EDITS)
            out.clear()
        if repair:
            repair.end()
            decide()
            yield as_batch(out, EDITS)

    return find_faults(turns).mapInArrow(work, EDITS)


class Summary:
    """What :func:`summarise_repairs` reports of one conversation, kept while its rows pass."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.cost = conv_id, 0
        self.first = self.latest = self.initial = None
        self.n_turns = self.illegal = 0
        self.faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.is_empty = True

    def see(self, turn: int | None, initial: str, fault: str | None) -> None:
        """Count a turn as it was before the repair."""
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest = turn
            self.n_turns += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial

    def apply(self, edit: str, role: str | None, text: str | None, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != DELETE:
            self.digest.update(f"{'' if self.is_empty else chr(10)}{role}:{text or ''}".encode())
            self.is_empty = False

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.n_turns if self.n_turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, whose result has to be given as it is.

    ``gaps``: turn numbers missing between the first and the last. ``blank``,
    ``duplicate``, ``truncated``: turns with that fault. ``illegal``: neighbouring turns
    whose roles may not follow one another. ``cost`` of all edits, their letters in order
    as ``audit``, and the SHA-256 of the repaired turns as ``role:text`` lines.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in small_batches(batches):
            done = []
            for conv_id, place, turn, role, text, fault, edit, new_role, cost in rows_of(batch):
                if place == 0:
                    if summary:
                        done.append(summary.row())
                    summary = Summary(conv_id)
                if edit != INSERT:
                    summary.see(turn, (role or "")[:1], fault)
                summary.apply(edit, new_role, text, cost)
            yield as_batch(done, SUMMARY)
        if summary:
            yield as_batch([summary.row()], SUMMARY)

    return edits.mapInArrow(work, SUMMARY)
