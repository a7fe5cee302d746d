"""Resolve the effective Spark configuration of each session.

There are four layers, in increasing precedence: the session builder's values, the launcher's
defaults, the user's settings, and the package list. The highest layer containing a key wins, even
if its value is null. Three layers are map columns on the session row. The defaults stay in a
separate table of arbitrary size, from which each report looks up only the keys it needs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from fleetlens.functions.labels import format_nullable
from fleetlens.functions.maps import has_key, map_or_empty, string_map, top_value
from fleetlens.functions.text import is_non_empty
from fleetlens.operators.joins import estimate_size_bytes, skew_join

LAYERS = ("built", "defaults", "user", "packages")
DEFAULTS_BLOCK_BYTES = 2 << 20

# The app name that the launcher assigns to every session, and the Spark config keys that it sets.
DEFAULT_APP_NAME = "SparkK8sApp"
APP_NAME_KEY = "spark.app.name"
MASTER_KEY = "spark.master"
EXECUTOR_IMAGE_KEY = "spark.kubernetes.executor.container.image"
DRIVER_HOST_KEY = "spark.driver.host"
NAMESPACE = "spark.kubernetes.namespace"
EXECUTOR_INSTANCES_KEY = "spark.executor.instances"
EXECUTOR_MEMORY_KEY = "spark.executor.memory"
EXECUTOR_CORES_KEY = "spark.executor.cores"
TEMPLATE_FILE_KEY = "spark.kubernetes.executor.podTemplateFile"
PACKAGES_KEY = "spark.jars.packages"


def accepted_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions that have a namespace, deduplicated by ``session_id``."""
    return sessions.filter(is_non_empty(col("namespace"))).dropDuplicates(
        ["session_id"]
    )


def rejected_sessions(sessions: DataFrame) -> DataFrame:
    """Return the deduplicated sessions that cannot open because they have no namespace."""
    return sessions.filter(~is_non_empty(col("namespace"))).dropDuplicates(
        ["session_id"]
    )


def layer_columns() -> list[Column]:
    """Return the layer columns from lowest to highest precedence."""
    return [col(name) for name in LAYERS]


@dataclass(frozen=True)
class LayeredConfig:
    """A shared ``defaults`` table and accepted ``sessions`` with a map for each other layer."""

    sessions: DataFrame
    defaults: DataFrame

    def defaults_of(self, *keys: str) -> Column:
        """Return a scalar subquery that yields a map of the defaults for ``keys``."""
        entries = collect_list(struct("conf_key", "conf_value"))
        matching_defaults = self.defaults.filter(col("conf_key").isin(*keys))
        return matching_defaults.agg(map_from_entries(entries)).scalar()

    def setting(self, key: str) -> Column:
        """Return the effective value of ``key`` for each session."""
        built_layer, _, *upper_layers = layer_columns()
        return top_value([built_layer, self.defaults_of(key), *upper_layers], lit(key))

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Add a ``defaults`` map column holding only the default for each row's ``conf_key``."""
        entries = self.defaults.select(
            "conf_key", create_map("conf_key", "conf_value").alias("defaults")
        )
        joined = skew_join(df, entries, ["conf_key"], "left")
        return joined.withColumn("defaults", map_or_empty(col("defaults")))

    def contested_defaults(self) -> DataFrame:
        """Join each session to the defaults whose ``conf_key`` it also sets in another layer."""
        built_layer, _, *upper_layers = layer_columns()
        keys = array_distinct(concat(*map(map_keys, [built_layer, *upper_layers])))
        session_keys = self.sessions.withColumn("conf_key", explode(keys))
        return skew_join(session_keys, self.defaults, ["conf_key"])

    def every_default(self) -> DataFrame:
        """Cross join the sessions with every default's ``conf_key`` and ``conf_value``.

        The defaults are packed into bounded blocks based on their estimated size. A single block
        is attached as a scalar subquery without shuffling the sessions; multiple blocks are joined
        by block ID.
        """
        num_blocks = estimate_size_bytes(self.defaults) // DEFAULTS_BLOCK_BYTES + 1
        entries = collect_list(struct("conf_key", "conf_value")).alias("packed")
        if num_blocks == 1:
            joined = self.sessions.withColumn(
                "packed", self.defaults.agg(entries).scalar()
            )
        else:
            block_id = pmod(F.hash("conf_key"), lit(num_blocks)).alias("block")
            all_block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
            blocks = self.defaults.groupBy(block_id).agg(entries).hint("merge")
            joined = skew_join(
                self.sessions.withColumn("block", all_block_ids), blocks, ["block"]
            )
        return joined.select(*self.sessions.columns, inline("packed"))


def _built_layer_values() -> dict[str, Column | str]:
    host = format_nullable(col("api_host"))
    port = format_nullable(col("api_port"))
    return {
        APP_NAME_KEY: DEFAULT_APP_NAME,
        MASTER_KEY: concat(lit("k8s://https://"), host, lit(":"), port),
        EXECUTOR_IMAGE_KEY: col("executor_image"),
        DRIVER_HOST_KEY: col("driver_host"),
        NAMESPACE: col("namespace"),
        EXECUTOR_INSTANCES_KEY: col("executor_instances").cast("string"),
        EXECUTOR_MEMORY_KEY: col("executor_memory"),
        EXECUTOR_CORES_KEY: col("executor_cores").cast("string"),
        TEMPLATE_FILE_KEY: col("template_file"),
    }


def build_layered_config(
    sessions: DataFrame, conf_defaults: DataFrame
) -> LayeredConfig:
    """Build the ``LayeredConfig`` of the accepted sessions, used as input by other operators."""
    jars = col("jars_packages")
    session_layers = {
        "built": string_map(_built_layer_values()),
        "user": map_or_empty(col("extra_conf")),
        "packages": map_or_empty(
            when(is_non_empty(jars), string_map({PACKAGES_KEY: jars}))
        ),
    }
    return LayeredConfig(
        accepted_sessions(sessions).withColumns(session_layers), conf_defaults
    )


def config_entries(
    config: LayeredConfig, *, uncontested_defaults: bool = True
) -> DataFrame:
    """Return one row per session, layer and key, flagged ``hidden`` if a higher layer overrides it.

    If ``uncontested_defaults`` is false, a default is included only if another layer sets its key.
    """
    built_layer, _, *upper_layers = layer_columns()
    layers = [built_layer, config.defaults_of(*_built_layer_values()), *upper_layers]
    is_overridden = coalesce(
        *(
            when(col("layer") == index, has_key(layers[index + 1 :], col("conf_key")))
            for index in range(len(layers))
        )
    )
    exploded = posexplode(array(built_layer, string_map({}), *upper_layers)).alias(
        "layer", "set"
    )
    entries = config.sessions.select("*", exploded)
    entries = entries.select("*", explode("set").alias("conf_key", "conf_value"))
    defaults = (
        config.every_default() if uncontested_defaults else config.contested_defaults()
    )
    defaults = defaults.withColumn("layer", lit(LAYERS.index("defaults")))
    output_cols = [
        "session_id",
        "conf_key",
        "conf_value",
        "layer",
        is_overridden.alias("hidden"),
    ]
    return entries.select(*output_cols).union(defaults.select(*output_cols))


def effective_settings(config: LayeredConfig) -> DataFrame:
    """Return one row per session and key, with the effective value and its source layer."""
    return config_entries(config).filter("NOT hidden").drop("hidden")


def resolve_config(entries: DataFrame, id_col: str = "session_id") -> DataFrame:
    """Resolve settings given as rows of ``id_col``, ``layer``, ``conf_key`` and ``conf_value``.

    Along with the effective value, return the value from the lowest layer (``lowest_value``) and
    the number of layers that set the key.
    """
    return entries.groupBy(id_col, "conf_key").agg(
        max_by("conf_value", "layer").alias("conf_value"),
        F.max("layer").alias("layer"),
        min_by("conf_value", "layer").alias("lowest_value"),
        count("*").alias("layer_count"),
    )
