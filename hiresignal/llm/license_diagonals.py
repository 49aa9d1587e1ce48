"""License notices in texts, found by diagonal voting.

Every pair of neighbouring words in a text is joined, by hash, to its places in the license templates.  A hit
votes for a diagonal: its place in the text less its place in the template.  A copied notice puts all its
votes on one diagonal; a word added or lost moves the rest to a neighbouring one, so neighbouring diagonals
are merged.  A span with enough votes is then verified: only hits that follow each other in the text as they do in
the template count, and each place of the template counts once.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresignal.llm.texts import hash_words, identified, lists, map_batches, plain_words, rolling_hashes

# Short names of licenses, which must stand word for word, and the label that each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening sentences of public license notices, which may be altered a little.  Where licenses share most of a sentence,
# each has its own, and the one with the most word pairs in a place is named.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted": "isc",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU": "gpl",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU Library General Public License": "lgpl",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-Share Alike": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "This work is licensed under a Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-Share Alike": "cc-by-nc-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "This is free and unencumbered software released into the public domain": "public-domain",
}

GRAM = 2
# Diagonals at most this far apart are one copy of a notice.
NEIGHBOURS = 2
# Notices that start at most this many words apart stand in one place.
SAME_PLACE = 4
# Share of a notice's word pairs that must be found.
NOTICE_SHARE = 0.75
# Stands at the end of every text, so that texts without a hit keep a row.
END = 0


def templates(spark) -> DataFrame:
    """One row for each word pair of each template: its hash, place and template."""
    rows = [(END, 0, "", "end", 1)]
    for kind, texts in (("phrase", PHRASES), ("notice", NOTICES)):
        for text, label in texts.items():
            grams = rolling_hashes(hash_words(plain_words(text.encode())), GRAM).view(np.int64).tolist()
            rows += [(gram, at, text, kind, len(grams)) for at, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, at int, template string, kind string, grams int")


def longest_run(places: np.ndarray, at: np.ndarray) -> tuple[int, int]:
    """Most template places that are hit in order, and the diagonal of the first of them.

    ``places`` and ``at`` are where hits stand in the text and in the template.  Each hit of a run stands further on
    than the last one in both, and at most ``NEIGHBOURS`` diagonals from it.
    """
    diagonals = places - at
    low = diagonals.min() - NEIGHBOURS
    one = 1 << 40  # a run is its length in ones, less where it starts, so that the largest is the longest and earliest
    best = np.zeros(diagonals.max() - low + NEIGHBOURS + 1, np.int64)  # run that ends on each diagonal
    earlier = deque([best] * (NEIGHBOURS + 1), NEIGHBOURS + 1)  # the same, one template place before, two before, ...
    for place in range(at.max() + 1):
        here = np.unique(diagonals[at == place]) - low
        # On a later diagonal, a hit must lie further back in the template to come first in the text.
        before = np.max([earlier[max(0, step)][here + step] for step in range(-NEIGHBOURS, NEIGHBOURS + 1)], axis=0)
        best = best.copy()
        best[here] = np.maximum(best[here], np.where(before > 0, before + one, 2 * one - 1 - here))
        earlier.appendleft(best)
    length, start = divmod(int(best.max()), one)
    return length, int(low) + one - 1 - start


def verified(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Spans with the votes and start of their longest run in place of all votes; only notices need it."""
    votes, first = batch["votes"].to_pylist(), batch["first"].to_pylist()
    for i, kind in enumerate(batch["kind"].to_pylist()):
        if kind == "notice":
            hits = batch["hits"][i].values
            votes[i], first[i] = longest_run(*(hits.field(name).to_numpy() for name in ("place", "at")))
    return pa.record_batch({name: batch[name] for name in ("doc_id", "text_id", "template", "kind", "grams")}
                           | {"first": pa.array(first, pa.int64()), "votes": pa.array(votes, pa.int64())})


def license_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text_id, template, kind, first (word of the text, from 0) and share of the template, for each span found.

    Every document also has one row of kind ``end``, whose ``first`` is its number of words.  A null text has no
    words.  Rows that repeat both id and text are reported once.
    """
    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        grams, lengths = [], []
        for text in batch["text"].to_pylist():
            words = hash_words(plain_words(text))
            pairs = np.full(len(words) + 1, 1, np.uint64)  # the last word starts no pair
            pairs[:max(0, len(words) - GRAM + 1)] = rolling_hashes(words, GRAM)
            pairs[-1] = END
            grams.append(pairs)
            lengths.append(len(pairs))
        return pa.record_batch({"doc_id": batch["doc_id"], "text_id": batch["text_id"],
                                "grams": lists(np.concatenate(grams).view(np.int64), lengths)})

    pairs = map_batches(identified(docs), hashed, "doc_id long, text_id long, grams array<long>")
    votes = (pairs.select("doc_id", "text_id", F.posexplode("grams").alias("place", "gram"))
             .join(F.broadcast(templates(docs.sparkSession)), "gram"))  # a few hundred rows, always
    copy = ["doc_id", "text_id", "template", "kind", "grams"]
    diagonals = (votes.groupBy(*copy, (F.col("place") - F.col("at")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places")))
    # Phrases take no part in merging: each of their diagonals is a span of its own.
    along = Window.partitionBy("doc_id", "text_id", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) <= NEIGHBOURS) & (F.col("kind") == "notice")
    hits = F.transform("places", lambda place: F.struct(
        place.cast("long").alias("place"), (place - F.col("diagonal")).cast("long").alias("at")))
    spans = (diagonals.withColumn("starts", F.when(apart, 0).otherwise(1))
             .withColumn("span", F.sum("starts").over(along))
             .groupBy(*copy, "span").agg(F.min("diagonal").cast("long").alias("first"), F.sum(F.size("places")).alias("votes"),
                                         F.flatten(F.collect_list(hits)).alias("hits")).drop("span"))
    share = F.least(F.lit(1.0), F.col("votes") / F.col("grams"))
    enough = share >= F.when(F.col("kind") == "notice", NOTICE_SHARE).otherwise(1.0)
    checked = map_batches(spans.where(enough), verified, "doc_id long, text_id long, template string, kind string, grams int, "
                          "first long, votes long")
    # Notices in one place are rivals: most votes win, then the template that is found most fully.
    place = Window.partitionBy("doc_id", "text_id", "kind").orderBy("first").rangeBetween(-SAME_PLACE, SAME_PLACE)
    strength = F.struct("votes", "share")
    return (checked.where(enough).withColumn("share", share)
            .withColumn("wins", (F.col("kind") != "notice") | (strength == F.max(strength).over(place))).where("wins")
            .select("doc_id", "text_id", "template", "kind", "first", "share"))


def license_labels(docs: DataFrame) -> DataFrame:
    """One row for each document: its words, phrases found, labels and the best share of a template."""
    labels = F.create_map(*(F.lit(x) for pair in {**PHRASES, **NOTICES}.items() for x in pair))
    phrase = F.col("kind") == "phrase"
    joined = lambda found: F.array_join(F.array_sort(F.collect_set(found)), ",")
    return (license_spans(docs).withColumn("label", F.try_element_at(labels, "template"))
            .groupBy("doc_id", "text_id").agg(
                F.max(F.when(F.col("kind") == "end", F.col("first"))).cast("long").alias("n_words"),
                F.count_if(phrase).alias("n_base"),
                F.min(F.when(phrase, F.col("first"))).cast("long").alias("first_word"),
                F.max(F.when(phrase, F.col("first"))).cast("long").alias("last_word"),
                joined(F.when(phrase, F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
                F.coalesce(F.max(F.when(F.col("kind") != "end", F.col("share"))), F.lit(0.0)).alias("score")))
