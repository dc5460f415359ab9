"""The trie against a brute-force one, over several shards, with spilling and long groups of equal conversations."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from denryu.llm.conversation_trie import LISTS, MessageQueue, conversation_trie, turn_lists


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        convs = members[node]
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(convs) - 1) * (len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        out.add((convs[0], len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
    return out


def made_up_conversations(n: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(3)
    turns = [("user", ""), ("user", "one two"), ("assistant", "three"), ("", "four five six")]
    some = {c: rng.choices(turns, k=rng.randint(0, 5)) for c in rng.sample(range(10 * n), n)}
    same = {10 * n + c: [turns[1], turns[2]] for c in range(n)}
    return some | same | {-5: turns * 30}


def test_every_node_matches_brute_force(spark):
    conversations = made_up_conversations(150)
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    lists = turn_lists(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(4))
    turnless = spark.createDataFrame([(c, []) for c, turns in conversations.items() if not turns], LISTS)
    for options in ({}, {"chunk": 7, "room": 5}):
        got = conversation_trie(lists.unionByName(turnless), **options).collect()
        assert len(got) == len(brute_force(conversations))
        assert {tuple(r) for r in got} == brute_force(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "b"), (1, 0, None, None), (2, 0, "", ""), (2, None, "user", "b"), (None, 0, "user", "lost"), (3, 5, "user", "b"), (3, 5, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("depth", F.lit("clash"))
    first = [("user", "b")]
    expected = {1: [*first, ("", "")], 2: [*first, ("", "")], 3: first * 2}
    assert {tuple(r) for r in conversation_trie(turn_lists(turns)).collect()} == brute_force(expected)
    assert conversation_trie(turn_lists(turns.limit(0))).count() == 0


def test_queue_spills_in_order():
    rng, queue = random.Random(1), MessageQueue(10)
    items = [(rng.randint(0, 20), i) for i in range(500)]
    for item in items:
        queue.push(item)
    assert [x for place in range(21) for x in queue.take((place,))] == sorted(items)
