"""A random forest trained with Spark ML and compiled to a plain SQL expression for inference.

The expression can score array elements in place, which avoids exploding documents and joining the scores back.
"""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from counterweight.functions.sql import bind, literal
from counterweight.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL expressions over a feature array ``x``. Each returns its leaf's positive-class fraction."""

    trees: tuple[str, ...]

    @classmethod
    def fit(cls, df: DataFrame, n_trees: int, max_depth: int) -> "Forest":
        """Train on a DataFrame with an ``array<double>`` column ``features`` and a boolean column ``label``."""
        estimator = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
        )
        model = estimator.fit(
            df.select(
                array_to_vector("features").alias("features"),
                expr("double(label) AS label"),
            )
        )
        path = f"{create_scratch_folder(df.sparkSession, 'forest')}/model"
        model.save(path)
        node_rows = df.sparkSession.read.parquet(f"{path}/data").collect()
        nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

        def node_to_sql(tree_id: int, node_id: int) -> str:
            node = nodes[tree_id, node_id]
            if node.leftChild < 0:
                return literal(
                    round(
                        sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1), 3
                    )
                )
            condition = f"x[{node.split.featureIndex}] <= {literal(node.split.leftCategoriesOrThreshold[0])}"
            return f"IF({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

        return cls(tuple(node_to_sql(tree_id, 0) for tree_id in range(n_trees)))

    def probability(self, features_expr: str) -> str:
        """Return a SQL expression that averages the trees' predictions for a feature array."""
        return bind(
            "x", features_expr, f"({' + '.join(self.trees)}) / {len(self.trees)}"
        )
