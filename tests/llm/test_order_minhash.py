import random

from pyspark.sql import functions as F

from postmask.llm.order_minhash import PARTS, fingerprint, likeness


def prints(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    return [r.f for r in df.withColumn("f", fingerprint(F.col("text"))).orderBy("id").collect()]


def same(a, b):
    return sum(a[i : i + 8] == b[i : i + 8] for i in range(0, PARTS * 8, 8)) / PARTS


def test_likeness_follows_edits_and_order(spark):
    rng = random.Random(2)
    near, moved, far = [], [], []
    texts = []
    for _ in range(40):
        words = [f"w{rng.randrange(3000)}" for _ in range(400)]
        edited = list(words)
        for _ in range(8):
            edited[rng.randrange(400)] = "edited"
        shuffled = [w for i in rng.sample(range(0, 400, 4), 100) for w in words[i : i + 4]]
        texts += [" ".join(x) for x in (words, edited, shuffled)]
    found = prints(spark, texts)
    for i in range(0, 120, 3):
        near.append(same(found[i], found[i + 1]))
        moved.append(same(found[i], found[i + 2]))
        far.append(same(found[i], found[(i + 3) % 120]))
    mean = lambda x: sum(x) / len(x)
    # Eight changed words leave 92 % of the pairs, and two pairs in order agree by its square.
    assert 0.78 < mean(near) < 0.92 and max(far) < 0.2
    # A plain min-hash would give the moved text the share of pairs kept, about 0.6.
    assert mean(moved) < 0.45


def test_odd_texts(spark):
    found = prints(spark, [None, "", " \n", "one", "one", "one two", "two one", "a " * 50_000, "a " * 49_999, "x" * 300_000])
    assert all(len(f) == PARTS * 8 for f in found)
    assert found[0] == found[1] == found[2] and found[3] == found[4]
    assert len(set(found[2:7])) == 4
    assert same(found[7], found[8]) > 0.9


def test_likeness(spark):
    row = spark.createDataFrame([("0" * 256, "0" * 128 + "1" * 128)], "a string, b string")
    assert tuple(row.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("a"))).first()) == (0.5, 1.0)
