"""Training data preparation: deduplication, label encoding, splitting, feature transforms and class balancing."""

import threading
import uuid
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import BooleanType, NumericType, StructField

from coppice.errors import JobError, require
from coppice.functions.columns import finite, named
from coppice.models.binning import PART_COLUMN
from coppice.models.model import FEATURES, with_features
from coppice.operators import oversampling, sampling
from coppice.operators.entities import (
    DUPLICATE_ENTITIES_WARNING,
    SOURCE_ROWS_COLUMN,
    deduplicate_entities,
    label_code,
)
from coppice.operators.selection import project, with_row_keys
from coppice.operators.splitting import (
    SPLIT_COLUMN,
    SPLIT_NAMES,
    TRAIN,
    VALIDATION,
    random_split,
    split_by_time,
    split_counts,
    split_number,
)
from coppice.operators.treatments import (
    Preprocessor,
    FeatureTransform,
    fit_preprocessor,
)
from coppice.plans.reading import EVENT_TIME, LOAD_ORDER, ReadSpec
from coppice.plans.run import Run
from coppice.plans.settings import ENTITY, LABEL
from coppice.plans.training_spec import TrainingSpec
from coppice.session import checkpoint
from coppice.sources.catalog import Catalog
from coppice.sources.location import Location

INVALID_LABELS_ERROR = "DATA_QUERY_FAILED", "target: some labels are null or unknown"


class EntityTables:
    """Cache of tables with one row per entity. Requests that read the same rows share one scan of all their columns.

    Tables are materialized as Parquet, so later steps that need only keys or labels can prune the feature columns.
    """

    def __init__(
        self, catalog: Catalog, specs: Iterable[TrainingSpec], scratch_dir: Location
    ):
        self._catalog = catalog
        self._scratch = scratch_dir
        self._wanted: dict[Hashable, set[str]] = defaultdict(set)
        for spec in specs:
            self._wanted[self._key(spec)].update(spec.sources.values())
        self._locks = {key: threading.Lock() for key in self._wanted}
        self._tables: dict[Hashable, DataFrame] = {}

    def new_folder(self) -> Location:
        return self._scratch / uuid.uuid4().hex

    def of(self, spec: TrainingSpec) -> DataFrame:
        """Return the request's columns plus ``source_rows`` and, for a time-based split, ``event_time``."""
        key = self._key(spec)
        with self._locks[key]:
            if key not in self._tables:
                self._tables[key] = self.new_folder().save(
                    self._read(spec, self._wanted[key])
                )
        extra_columns = [
            ENTITY,
            SOURCE_ROWS_COLUMN,
            *([EVENT_TIME] if spec.splitting.by_time else []),
        ]
        return project(
            self._tables[key],
            {**spec.sources, **dict(zip(extra_columns, extra_columns))},
        )

    def _can_share(self, spec: TrainingSpec) -> bool:
        """Return whether an entity's first row is the same regardless of which columns are read."""
        is_single_table = isinstance(spec.read, ReadSpec) and not spec.read.relations
        return (
            is_single_table
            and self._catalog.order(spec.read.tables[0].name).load_order is not None
        )

    def _key(self, spec: TrainingSpec) -> Hashable:
        sample_key = spec.sampling.percent and (
            spec.sampling.percent,
            spec.sampling.seed,
        )
        columns = None if self._can_share(spec) else frozenset(spec.sources.values())
        return (
            spec.read,
            spec.sources.get(ENTITY),
            spec.splitting.by_time,
            sample_key,
            columns,
        )

    def _read(self, spec: TrainingSpec, columns: set[str]) -> DataFrame:
        if self._can_share(spec):
            # A missing column must fail only the requests that reference it.
            columns = columns.intersection(
                spec.read.joined(self._catalog, list(columns)).columns
            )
        sources = {name: name for name in sorted(columns)}
        if ENTITY in spec.sources:
            df = spec.read.rows(
                self._catalog,
                sources | {ENTITY: spec.sources[ENTITY]},
                spec.splitting.by_time,
            )
            df = deduplicate_entities(df, ENTITY, LOAD_ORDER)
        else:
            df = spec.read.rows(self._catalog, sources, spec.splitting.by_time)
            df = with_row_keys(df, LOAD_ORDER, ENTITY).withColumn(
                SOURCE_ROWS_COLUMN, lit(1)
            )
        if spec.sampling.percent:
            # The predicate depends only on the entity key, so Spark pushes it down below the shuffle.
            df = sampling.sample_percent(
                df, ENTITY, spec.sampling.percent, spec.sampling.seed
            )
        return df.drop(LOAD_ORDER)


def _smallest_class_quotas(
    entities_df: DataFrame, spec: TrainingSpec
) -> Mapping[str, int]:
    valid_df = entities_df.filter(
        label_code(entities_df.schema[LABEL], spec.class_labels).isNotNull()
    )
    counts = oversampling.count_by_class(
        valid_df.select(col(LABEL).cast("string")), LABEL, spec.limits.max_classes
    )
    require(counts, "the query returns no labelled rows", "EMPTY_DATASET")
    return dict.fromkeys(counts, min(counts.values()))


def encode_label(label: StructField, class_labels: Sequence[str]) -> Column:
    """Encode the label as a class code, or as a finite number if there are no classes. Invalid labels become null."""
    return (
        label_code(label, class_labels)
        if class_labels
        else finite(named(label.name).try_cast("double"))
    )


def load_entities(run: Run, spec: TrainingSpec, tables: EntityTables) -> DataFrame:
    """Load entities, apply class quotas and the row limit, and encode labels. Any invalid label fails the job."""
    config, entities_df = spec.sampling, tables.of(spec)
    if config.undersample:
        quotas = config.quotas or _smallest_class_quotas(entities_df, spec)
        entities_df = sampling.apply_class_quotas(
            entities_df, ENTITY, LABEL, quotas, config.seed
        )

    label = (
        encode_label(entities_df.schema[LABEL], spec.class_labels)
        if LABEL in spec.sources
        else lit(0.0)
    )
    count_exprs = (
        count_if(sampling.matches_class(entities_df.schema[LABEL], name))
        for name in config.quotas or ()
    )
    summary_df = entities_df.agg(
        F.count("*"), F.count(label), bool_or(col(SOURCE_ROWS_COLUMN) > 1), *count_exprs
    )
    row_count, labelled_count, has_duplicates, *class_counts = summary_df.first()
    require(row_count, "the query returns no rows", "EMPTY_DATASET")
    if labelled_count < row_count:
        raise JobError(*INVALID_LABELS_ERROR)
    if has_duplicates:
        run.warn(DUPLICATE_ENTITIES_WARNING)
    for position, (quota, class_count) in enumerate(
        zip((config.quotas or {}).values(), class_counts), start=1
    ):
        if sampling.is_below_quota(quota, class_count):
            run.warn(
                f"class_amounts: entry {position} asks for {quota} rows, but its class has {class_count}"
            )

    if config.limit and config.limit < row_count:
        entities_df = sampling.sample_at_most(
            entities_df, ENTITY, config.limit, config.seed
        )
    return entities_df.withColumn(LABEL, label)


def split_entities(
    entities_df: DataFrame, spec: TrainingSpec
) -> tuple[DataFrame, dict[str, int]]:
    """Add ``split_name`` and count the rows per split. A split with a positive ratio must not be empty."""
    config = spec.splitting
    if config.by_time:
        split_df = split_by_time(entities_df, ENTITY, EVENT_TIME, config.ratios)
    else:
        split_df = random_split(
            entities_df,
            ENTITY,
            config.ratios,
            config.seed,
            LABEL if config.stratify else None,
        )
    counts = split_df.agg(*split_counts()).first().asDict()
    for name in SPLIT_NAMES:
        require(
            counts[name] or not getattr(config.ratios, name),
            f"too few rows for a {name} split",
            "EMPTY_DATASET",
        )
    return split_df, counts


def fit_feature_transforms(
    split_df: DataFrame, spec: TrainingSpec, scratch_dir: Location
) -> Preprocessor | None:
    """Fit the feature transforms on the train split only. Return None if all features pass through unchanged."""
    error_code = "FEATURE_ENGINEERING_FAILED"
    transforms = dict(spec.treatments)
    for name, transform in transforms.items():
        is_numeric = isinstance(
            split_df.schema[name].dataType, NumericType | BooleanType
        )
        require(
            is_numeric or transform.one_hot,
            "features: one that isn't numeric needs ONE_HOT",
            error_code,
        )
        if not spec.is_boosted and not transform.one_hot:
            # Only boosted trees handle missing values, and regularization requires features on a common scale.
            scale = transform.scale or spec.algorithm == "logistic_regression"
            transforms[name] = replace(transform, fill=True, scale=scale)
    if set(transforms.values()) == {FeatureTransform()}:
        return None
    preprocessor = fit_preprocessor(
        split_df.filter(col(SPLIT_COLUMN) == TRAIN), transforms, scratch_dir
    )
    num_features = sum(feature.category_count or 1 for feature in preprocessor.features)
    require(
        num_features <= spec.limits.max_features,
        f"features: encode to more than {spec.limits.max_features} values",
        error_code,
    )
    return preprocessor


def _to_knn_points(train_df: DataFrame, num_features: int) -> DataFrame:
    """Return each row's original ``values`` and a k-NN search ``vector`` with non-finite values mean-imputed."""
    means = train_df.agg(
        *(avg(finite(col(FEATURES)[index])) for index in range(num_features))
    ).first()
    fill_values = lit([mean or 0.0 for mean in means]).cast("array<float>")
    imputed = zip_with(
        FEATURES, fill_values, lambda value, mean: coalesce(finite(value), mean)
    )
    vectors = imputed.cast("array<double>").alias("vector"), col(FEATURES).cast(
        "array<double>"
    ).alias("values")
    return train_df.select(col(ENTITY).alias("id"), LABEL, *vectors)


def _generate_oversampled_rows(
    run: Run, train_df: DataFrame, spec: TrainingSpec, num_features: int
) -> DataFrame:
    """Generate duplicated or synthetic rows to balance the train split, each with its own ``entity`` key."""
    method = spec.sampling.oversample_method
    target_counts = spec.sampling.targets or {}
    seed = spec.sampling.seed
    require(
        target_counts.keys() <= set(spec.class_labels),
        "class_amounts: names an unknown class",
    )
    targets = {
        spec.class_labels.index(label): count for label, count in target_counts.items()
    }
    if method not in oversampling.SYNTHETIC_METHODS:
        oversampled_df = oversampling.random_oversample(
            train_df, ENTITY, LABEL, targets, seed, spec.limits.max_classes
        )
        return checkpoint(
            oversampled_df.filter("copy_no > 0").select(
                xxhash64(ENTITY, "copy_no"), LABEL, FEATURES
            )
        )

    deficits = oversampling.compute_class_deficits(
        oversampling.count_by_class(train_df, LABEL, spec.limits.max_classes), targets
    )
    points_df = checkpoint(_to_knn_points(train_df, num_features))
    dfs = [train_df.select(ENTITY, LABEL, FEATURES).limit(0)]
    for code, deficit in deficits.items():
        synthetic_df = oversampling.generate_synthetic_samples(
            points_df, code, deficit, method, num_features, seed
        )
        dfs.append(
            synthetic_df.select(
                xxhash64("base_id", "copy_no"),
                lit(code),
                col("features").cast("array<float>"),
            )
        )
    generated_df = checkpoint(reduce(DataFrame.union, dfs))
    if (count := generated_df.count()) < sum(deficits.values()):
        run.warn(
            f"class_balance: made {count} of {sum(deficits.values())} rows, as a class has no usable neighbours"
        )
    return generated_df


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled feature vectors: the ``real`` train and validation rows as parts 0 and 1, and any ``added`` to train."""

    feature_names: tuple[str, ...]
    real: DataFrame
    added: DataFrame | None = None

    @property
    def width(self) -> int:
        return len(self.feature_names)

    @property
    def rows(self) -> DataFrame:
        return (
            self.real
            if self.added is None
            else self.real.unionByName(self.added.withColumn(PART_COLUMN, lit(0)))
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col(PART_COLUMN) == 0)

    @property
    def real_train(self) -> DataFrame:
        return self.real.filter(col(PART_COLUMN) == 0)


def build_training_examples(
    run: Run, split_df: DataFrame, spec: TrainingSpec, preprocessor: Preprocessor | None
) -> TrainingExamples:
    """Build the learner's input. Oversampling runs after the split, so generated rows never leak into evaluation."""
    features_df = with_features(
        split_df.filter(col(SPLIT_COLUMN).isin(TRAIN, VALIDATION)),
        spec.features,
        preprocessor,
    )
    # Hash entity keys of any type so they have the same type as the keys of oversampled rows.
    original_df = features_df.select(
        xxhash64(ENTITY).alias(ENTITY),
        LABEL,
        FEATURES,
        split_number().alias(PART_COLUMN),
    )
    examples = TrainingExamples(
        preprocessor.output_names if preprocessor else spec.features, original_df
    )
    if not spec.sampling.oversample_method:
        return examples
    generated_df = _generate_oversampled_rows(
        run, examples.real_train, spec, examples.width
    )
    return replace(examples, added=generated_df.toDF(ENTITY, LABEL, FEATURES))
