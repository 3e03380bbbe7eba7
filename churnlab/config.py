"""Settings of the comparison workflow.

A ``WorkflowConfig`` names the table, its id and target, the split and the
settings of the four models; its defaults are the workflow's defaults. A
``TableSpec`` also says which feature columns to leave out of the model: free
text and line identifiers are categorical by type, but one-hot encoding them
would give one slot per row. Unless it lists them, they are found from their values.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    table_name: str
    id_column: str
    target_column: str
    exclude_features: tuple[str, ...] | None = None


# Known tables: the subscriber snapshots keep their free-text agent note out of
# the features, the offer responses their subscriber line.
TABLE_SPECS = {
    "subscriber_churn": TableSpec("subscriber_churn", "phone_number", "churn", ("notes",)),
    "offer_responses": TableSpec("offer_responses", "account_id", "responded", ("phone_number",)),
}


def table_spec(table_name: str, id_column: str | None = None, target_column: str | None = None) -> TableSpec:
    """The spec of a known table, with id and target overridable; unknown tables
    get a spec that leaves out what looks like free text."""
    known = TABLE_SPECS.get(table_name)
    if known is None:
        if id_column is None or target_column is None:
            raise KeyError(f"table {table_name!r} needs an id and a target column")
        return TableSpec(table_name, id_column, target_column)
    return TableSpec(
        table_name,
        id_column or known.id_column,
        target_column or known.target_column,
        known.exclude_features,
    )


@dataclass(frozen=True)
class ModelSettings:
    """Settings of the four classifiers.

    ``max_iter`` is the iteration count of the linear models and the number of
    boosting rounds; ``max_depth`` and ``max_bins`` shape both tree models;
    ``aggregation_depth`` shapes only the reduce tree of the linear models.
    """

    max_iter: int = 100
    max_depth: int = 10
    max_bins: int = 5
    n_trees: int = 1000
    fit_intercept: bool = True
    lr_standardize: bool = False
    svm_standardize: bool = True
    elastic_net_param: float = 0.8
    reg_param: float = 0.4
    seed: int = 1234
    aggregation_depth: int = 2
    lr_threshold: float = 0.5
    svm_threshold: float = 0.0
    gbt_step_size: float = 0.1


@dataclass(frozen=True)
class Source:
    """Where a labelled table lies, in any format Spark reads.

    By default a CSV file or folder with a header, its types inferred. ``options`` are
    those of Spark's reader; for CSV they replace the library's own.
    """

    path: str
    format: str = "csv"
    options: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class WorkflowConfig:
    """One run of the workflow. Without a ``source`` the table is read by name from
    the folder of tables that the run is given."""

    config_id: int = 1
    config_name: str = "default"
    table: TableSpec = field(default_factory=lambda: TABLE_SPECS["subscriber_churn"])
    train_fraction: float = 0.8
    seed: int = 1234
    models: ModelSettings = field(default_factory=ModelSettings)
    source: Source | None = None

    @classmethod
    def from_row(cls, row) -> "WorkflowConfig":
        """Build a config from one row of a run-settings table."""
        r = row.asDict() if hasattr(row, "asDict") else dict(row)
        models = ModelSettings(
            max_iter=int(r["max_iter"]),
            max_depth=int(r["max_depth"]),
            max_bins=int(r["max_bins"]),
            n_trees=int(r["n_trees"]),
            fit_intercept=bool(r["fit_intercept"]),
            lr_standardize=bool(r["lr_standardize"]),
            svm_standardize=bool(r["svm_standardize"]),
            elastic_net_param=float(r["elastic_net_param"]),
            reg_param=float(r["reg_param"]),
            seed=int(r["seed"]),
        )
        return cls(
            config_id=int(r["config_id"]),
            config_name=str(r["config_name"]),
            table=table_spec(r["table_name"], r["id_column"], r["target_column"]),
            train_fraction=float(r["train_fraction"]),
            seed=int(r["seed"]),
            models=models,
        )


DEFAULT_CONFIG = WorkflowConfig()
