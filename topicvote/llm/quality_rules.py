"""Word statistics of documents, and robust multivariate outliers.

Documents of one language and source are alike in length, word length, symbols
and repetition.  A minimum-covariance-determinant estimate finds the centre and
spread of the tightest half of each group, so bad documents cannot hide by
widening it as long as they are fewer than half.  A document is rejected if its Mahalanobis distance from
its group's centre is too large, or if it fails a base rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicvote.llm.tables import keep

#: Base rules: fewest words, and the largest percentage of repeated words.
FEWEST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS = "#*$%&|<>"
STATISTICS = "struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long>"

#: Rows estimated together in one task, and the fewest rows of a group with an estimate of its own.
BLOCK_ROWS, GROUP_ROWS = 10_000, 200
#: Groups whose estimates (about 600 bytes each) are sent to every task.
BROADCAST_GROUPS = 20_000
#: Squared distance up to which rows join the final estimate: 97.5 % of chi-squared
#: with five degrees of freedom, and by how much leaving out the rest narrows it.
WITHIN, NARROWED = 12.83, 1.055
#: Spread that each transformed statistic has at least: log of words, characters
#: per word, root of symbols per character, log of repeated lines, root of the
#: share of repeated words.  Most documents have no symbols at all, and one
#: should not make an outlier.
LEAST_SPREAD = (0.3, 0.3, 0.04, 0.7, 0.15)
#: Squared distance from which a document is rejected: chi-squared with five
#: degrees of freedom exceeds it once in a million.
FARTHEST = 35.9


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """``STATISTICS`` of one whole text.

    Words are runs without ASCII white space.  Repeated words lie in a window of
    three words that the text holds twice or more; a repeated line has a word
    and equals an earlier line.
    """
    import numpy as np

    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    spaces = sum(map(text.count, " \t\n\r\v\f"))
    repeated = 0
    if len(words) > 3:
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), "i8", len(words))
        pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
        _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
        twice = count[window] > 1
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:len(words) - 2 + shift] |= twice
        repeated = int(covered.sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(words), len(text) - spaces, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def statistics(text: Column | str) -> Column:
    """``text_statistics`` as a column."""
    @F.arrow_udf(STATISTICS)
    def counted(texts):
        import pyarrow as pa

        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        columns = zip(*map(text_statistics, texts.to_pylist())) if len(texts) else [[]] * 5
        return pa.StructArray.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names)

    return counted(text)


def tightest(rows, seed: int = 11, starts: int = 12):
    """Centre and covariance of the subset with the smallest covariance determinant.

    From several random starts and one at the medians, rows are re-chosen by
    their distance until the determinant stops falling; the covariance is then
    scaled so that half of all rows lie within the median chi-squared distance.
    The subset has just over half of the rows, the fewest that outliers cannot
    make up.  So few rows vary less than all good ones, so the result is
    estimated anew from every row that is near by the first estimate.
    """
    import numpy as np

    n, width = rows.shape
    least = np.diag(np.square(LEAST_SPREAD))
    size = min(n, (n + width + 1) // 2)
    rng = np.random.default_rng(seed)

    def estimate(subset):
        return subset.mean(0), np.cov(subset, rowvar=False, bias=True) + least

    def distances(center, cov):
        away = rows - center
        return np.einsum("ij,ij->i", away @ np.linalg.inv(cov), away)

    def improve(center, cov, steps):
        for _ in range(steps):
            nearest = np.argpartition(distances(center, cov), size - 1)[:size] if size < n else np.arange(n)
            last, (center, cov) = np.linalg.det(cov), estimate(rows[nearest])
            if np.linalg.det(cov) >= last * (1 - 1e-9):
                break
        return center, cov

    middle = np.median(rows, axis=0)
    spread = np.square(1.4826 * np.median(np.abs(rows - middle), axis=0))
    begun = [improve(middle, np.diag(spread) + least, 2)]
    for _ in range(starts):
        begun.append(improve(*estimate(rows[rng.choice(n, min(n, width + 1), replace=False)]), 2))
    begun.sort(key=lambda e: np.linalg.det(e[1]))
    center, cov = min((improve(*e, 50) for e in begun[:3]), key=lambda e: np.linalg.det(e[1]))
    median_chi2 = width * (1 - 2 / (9 * width)) ** 3
    cov = cov * max(1.0, float(np.median(distances(center, cov))) / median_chi2)
    center, cov = estimate(rows[distances(center, cov) <= WITHIN])
    return center, cov * NARROWED


def _squared_distance(point: Column, fit: Column) -> Column:
    """The squared Mahalanobis distance of a point from a fit (``estimate`` and ``inverse``)."""
    width = len(LEAST_SPREAD)
    away = [point[i] - fit["estimate"][i] for i in range(width)]
    return sum((fit["inverse"][width * i + j] * away[i] * away[j] for i in range(width) for j in range(width)),
               F.lit(0.0))


def _refined(points: DataFrame) -> DataFrame:
    """One estimate per ``key`` from every ``point`` near its first ``fit``, by grouped sums."""
    width = len(LEAST_SPREAD)
    away = [F.col("point")[i] - F.col("fit.estimate")[i] for i in range(width)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    sums = (points.where(_squared_distance(F.col("point"), F.col("fit")) <= WITHIN).groupBy("key")
            .agg(F.first("fit.estimate").alias("start"), *(F.avg(away[i]).alias(f"m{i}") for i in range(width)),
                 *(F.avg(away[i] * away[j]).alias(f"c{i}{j}") for i, j in pairs)))

    def covariance(i: int, j: int) -> Column:
        i, j = min(i, j), max(i, j)
        least = LEAST_SPREAD[i] ** 2 if i == j else 0.0
        return (F.col(f"c{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") + least) * NARROWED

    return sums.select("key", F.array(*(F.col("start")[i] + F.col(f"m{i}") for i in range(width)),
                                      *(covariance(i, j) for i in range(width) for j in range(width))).alias("refined"))


def judge(docs: DataFrame, text_col: str = "text", groups: tuple[str, ...] = ("lang", "source"),
          keep_text: bool = True) -> DataFrame:
    """``docs``' columns (without the text unless ``keep_text``) with a struct ``quality``.

    ``quality`` holds the statistics, ``base_failed``, ``distance`` (squared,
    null for documents that fail a base rule) and ``kept``.  Rows are kept apart
    even if they repeat, and every column of ``groups`` may be null.  A group of
    fewer than ``GROUP_ROWS`` documents is judged by the estimate of its whole
    language, and by that of the whole table, however small, if these are too
    few as well.  A column ``quality`` is replaced.  An empty table gives an empty result.

    With ``keep_text`` the statistics are computed twice, once for the estimates
    and once for the result, so that no text is copied or moved.
    """
    import numpy as np

    kept = [c for c in docs.columns if c != "quality" and (keep_text or c != text_col)]
    n, stats = F.col("quality.n_words"), F.col("quality")
    base_failed = (n < FEWEST_WORDS) | (100 * stats.n_repeat_words > MOST_REPEATED * n)
    measured = (docs.select(*kept, statistics(text_col).alias("quality"))
                .withColumn("quality", stats.withField("base_failed", base_failed)))
    # A written row number deals rows to blocks, so that a task that runs again deals them alike.
    numbered = stats.withField("row", F.monotonically_increasing_id()).alias("quality")
    if keep_text:
        narrow = keep(measured.select(*groups, numbered), "text-statistics")
    else:
        narrow = measured = keep(measured.withColumn("quality", numbered), "text-statistics")

    point = F.array(F.log1p(n), stats.word_chars / n, F.sqrt(stats.n_symbols / stats.word_chars),
                    F.log1p(stats.n_dup_lines), F.sqrt(stats.n_repeat_words / n))
    passed = narrow.where(~F.col("quality.base_failed")).select(
        *(F.col(g).cast("string").alias(f"g{i}") for i, g in enumerate(groups)), point.alias("point"),
        stats.row.alias("row"))

    # A group key is the longest run of grouping columns that has enough rows.
    levels = [F.to_json(F.array(*(F.col(f"g{i}") for i in range(k)))) if k else F.lit("[]")
              for k in range(len(groups), -1, -1)]
    names = [f"l{i}" for i in range(len(levels))]
    sizes = passed.select(*(c.alias(a) for c, a in zip(levels, names))).groupBy(*names).count()
    chosen = sizes.withColumn("key", F.when(F.col("count") >= GROUP_ROWS, F.col(names[0])))
    for name in names[1:-1]:
        rows = F.sum("count").over(Window.partitionBy(name))
        chosen = chosen.withColumn("key", F.coalesce("key", F.when(rows >= GROUP_ROWS, F.col(name))))
    keys = keep(chosen.select(F.col(names[0]).alias("group"), F.coalesce("key", names[-1]).alias("key"), "count",
                              F.array(*names).alias("levels")), "text-groups")
    # All rows of a language or of the table take part in its estimate, if one is needed.
    members = (keys.select("group", "count", F.explode("levels").alias("key"))
               .join(keys.select("key").distinct(), "key"))
    totals = members.groupBy("key").agg(F.sum("count").alias("rows"))

    def estimated(table):
        import pyarrow as pa

        center, cov = tightest(np.array(table.column("point").to_pylist()))
        return pa.table({"key": [table.column("key")[0].as_py()], "estimate": [[*center, *cov.ravel()]]})

    width = len(LEAST_SPREAD)
    points = passed.select(levels[0].alias("group"), "point", "row").join(members.join(totals, "key"), "group")
    blocks = (points.select("key", "point", F.pmod(F.xxhash64("row"), F.ceil(F.col("rows") / BLOCK_ROWS)).alias("block"))
              .groupBy("key", "block").applyInArrow(estimated, "key string, estimate array<double>"))
    mean = F.array(*(F.avg(F.col("estimate")[i]) for i in range(width + width * width)))

    @F.arrow_udf("array<double>")
    def inverted(estimates):
        import pyarrow as pa

        return pa.array([np.linalg.inv(np.reshape(e[width:], (width, width))).ravel().tolist()
                         for e in estimates.to_pylist()], pa.list_(pa.float64()))

    # Blocks give the start; all rows of the group together give its estimate.
    starts = keep(blocks.groupBy("key").agg(mean.alias("estimate"))
                  .select("key", F.struct("estimate", inverted("estimate").alias("inverse")).alias("fit")), "text-starts")
    refined = _refined(points.select("key", "point").join(starts, "key"))
    fits = keep(starts.join(refined, "key", "left").select("key", F.coalesce("refined", "fit.estimate").alias("estimate"))
                .select("key", "estimate", inverted("estimate").alias("inverse")), "text-estimates")
    by_group = keys.join(fits, "key").select(F.col("group").alias("text_group"),
                                             F.struct("estimate", "inverse").alias("text_fit"))
    if keys.count() <= BROADCAST_GROUPS:
        by_group = F.broadcast(by_group)

    group = F.to_json(F.array(*(F.col(g).cast("string") for g in groups)))
    judged = measured.join(by_group, F.col("text_group") == group, "left")
    distance = F.when(~stats.base_failed, _squared_distance(point, F.col("text_fit")))
    return judged.select(*kept, stats.dropFields("row").withField("distance", distance).withField(
        "kept", ~stats.base_failed & (F.coalesce(distance, F.lit(0.0)) <= FARTHEST)).alias("quality"))
