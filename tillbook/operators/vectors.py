"""Build model feature vectors indexed by a dimension such as category or month."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    lit,
    row_number,
    sequence,
    split,
    transform,
    try_element_at,
)

from tillbook.session import reliable_checkpoint


def index_dimension(totals: DataFrame, dimension: str) -> DataFrame:
    """Assign each distinct value, including null, a zero-based ``slot`` index in sort order."""
    index = row_number().over(Window.orderBy(dimension)) - 1
    return reliable_checkpoint(
        totals.select(dimension).distinct().withColumn("slot", index)
    )


def to_dense_array(values_by_index: Column, size: int) -> Column:
    """Convert an index-to-value map to an array of ``size`` doubles, filling gaps with zero."""
    return transform(
        sequence(lit(0), lit(size - 1)),
        lambda index: coalesce(
            try_element_at(values_by_index, index).cast("double"), lit(0.0)
        ),
    )


def array_literal(values: np.ndarray) -> Column:
    """Encode model parameters as one array literal, so new values reuse the generated code."""
    return split(lit(",".join(map(repr, values.tolist()))), ",").cast("array<double>")


def gram_matrix(df: DataFrame, vector: Column) -> np.ndarray:
    """Compute the Gram matrix (the sum of each ``vector``'s outer product) on the executors."""
    vectors = MLUtils.convertVectorColumnsFromML(
        df.select(array_to_vector(vector).alias("row"))
    )
    return RowMatrix(vectors).computeGramianMatrix().toArray()
