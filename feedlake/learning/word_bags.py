"""Matrix products between bag-of-words texts and a table of word vectors.

A few frequent words account for nearly all occurrences. Their vectors are broadcast, up to the
broadcast limit, to avoid shuffling the texts. Only occurrences of the remaining words are joined
and shuffled. The split between common and rare words affects performance, never the result.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, desc, explode, expr, lit

from feedlake.functions.vectors import from_matrix, list_parent_indices, to_matrix
from feedlake.operators.bounds import broadcast_limit
from feedlake.operators.joins import find_hot_keys, salted_join
from feedlake.sources.scratch import materialize

_BYTES_PER_VALUE = 8


def vector_sum(width: int, weight: str = "1") -> Column:
    """Return an aggregate that sums the `vector` column element-wise, weighted by `weight`."""
    sums = ", ".join(f"nvl(sum({weight} * vector[{i}]), 0)" for i in range(width))
    return expr(f"array({sums})").alias("vector")


class _BroadcastVocabulary(NamedTuple):
    """The broadcast `words` and their vectors, stored in `columns` as one array per dimension."""

    words: np.ndarray
    columns: np.ndarray

    def in_bags(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each occurrence's bag index and word index (-1 if rare), and a sum column per bag."""
        positions = pc.index_in(batch["words"].flatten(), pa.array(self.words))
        bag_idx = list_parent_indices(batch["words"])
        word_idx = positions.fill_null(-1).to_numpy().astype(np.intp)
        common_bag_idx = bag_idx[word_idx >= 0]
        common_word_idx = word_idx[word_idx >= 0]
        sums = np.zeros((len(self.columns), len(batch)))
        for total, column in zip(sums, self.columns):
            total += np.bincount(common_bag_idx, column[common_word_idx], len(batch))
        has_rare_sum = batch["rest"].is_valid().to_numpy(zero_copy_only=False)
        sums[:, has_rare_sum] += to_matrix(
            batch["rest"].drop_null(), len(self.columns)
        ).T
        return bag_idx, word_idx, sums


class WordBags:
    """Rows of a unique `bag` and its distinct `words`, to multiply by (`word`, `vector`) tables.

    Those tables have up to `num_words` rows, and vectors with `width` dimensions.
    """

    def __init__(self, bags: DataFrame, num_words: int, width: int):
        self._bags = bags
        self._width = width
        self._rare = None
        max_broadcast_words = max(
            broadcast_limit(bags.sparkSession) // (_BYTES_PER_VALUE * (width + 1)), 0
        )
        if num_words > max_broadcast_words:
            occurrences = bags.select("bag", explode("words").alias("word"))
            common = (
                occurrences.groupBy("word")
                .count()
                .orderBy(desc("count"), "word")
                .limit(max_broadcast_words)
            )
            self._common = broadcast(materialize(common.select("word"), "common-words"))
            self._rare = materialize(
                occurrences.join(self._common, "word", "left_anti"), "rare-uses"
            )
            self._hot = find_hot_keys(self._rare, "word")
            rare_flags = self._rare.select("bag", lit(True).alias("mixed")).distinct()
            self._bags = materialize(bags.join(rare_flags, "bag", "left"), "bags")

    def sums(self, vectors: DataFrame) -> DataFrame:
        """Return each bag's summed `vector` and `num_known_words`, its in-vocabulary word count."""
        bags, vocabulary = self._beside(vectors)

        def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bag_idx, word_idx, sums = vocabulary.in_bags(batch)
                num_known = (
                    np.bincount(bag_idx[word_idx >= 0], None, len(batch))
                    + batch["num_rare"].to_numpy()
                )
                columns = [
                    batch["bag"],
                    num_known.astype(np.int32),
                    from_matrix(sums.T),
                ]
                yield pa.record_batch(columns, ["bag", "num_known_words", "vector"])

        key_type = dict(bags.dtypes)["bag"]
        return bags.mapInArrow(
            sum_vectors, f"bag {key_type}, num_known_words int, vector array<double>"
        )

    def summed_means(self, vectors: DataFrame) -> DataFrame:
        """For each `word`, sum the mean vectors of the bags that contain it into `vector`."""
        bags, vocabulary = self._beside(vectors)

        def sum_bag_means(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros_like(vocabulary.columns)
            seen = np.zeros(len(vocabulary.words), bool)
            for batch in batches:
                bag_idx, word_idx, sums = vocabulary.in_bags(batch)
                means = sums / np.bincount(bag_idx, None, len(batch)).clip(1)
                is_rare = word_idx < 0
                if is_rare.any():
                    rare_words = batch["words"].flatten().filter(is_rare)
                    vector = from_matrix(means.T[bag_idx[is_rare]])
                    yield pa.record_batch({"word": rare_words, "vector": vector})
                bag_idx = bag_idx[~is_rare]
                word_idx = word_idx[~is_rare]
                seen[word_idx] = True
                for total, mean in zip(totals, means):
                    total += np.bincount(word_idx, mean[bag_idx], len(total))
            vector = from_matrix(totals.T[seen])
            yield pa.record_batch({"word": vocabulary.words[seen], "vector": vector})

        partial_sums = bags.select("words", "rest").mapInArrow(
            sum_bag_means, "word long, vector array<double>"
        )
        return partial_sums.groupBy("word").agg(vector_sum(self._width))

    def _beside(self, vectors: DataFrame) -> tuple[DataFrame, _BroadcastVocabulary]:
        """Return the bags with rare-word sums (`rest`) and `num_rare`, and the common vocabulary."""
        if self._rare is None:
            defaults = {"rest": lit(None).cast("array<double>"), "num_rare": lit(0)}
            bags = self._bags.withColumns(defaults)
        else:
            rare_by_bag = salted_join(
                self._rare, vectors, "word", hot=self._hot
            ).groupBy("bag")
            rare_sums = rare_by_bag.agg(
                vector_sum(self._width).alias("rest"), count("*").alias("num_rare")
            )
            with_rare = self._bags.filter("mixed").join(rare_sums, "bag", "left")
            common_only = self._bags.filter("mixed IS NULL")
            bags = with_rare.unionByName(common_only, allowMissingColumns=True).fillna(
                0, "num_rare"
            )
            vectors = vectors.join(self._common, "word")
        common = vectors.select("word", "vector").toArrow()
        columns = np.ascontiguousarray(to_matrix(common["vector"], self._width).T)
        return bags, _BroadcastVocabulary(common["word"].to_numpy(), columns)
