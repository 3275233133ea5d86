"""The tree register: four map layers, their uploads and their configuration."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadgate.catalog import Catalog
from loadgate.config import Configuration, Layer, read_destinations, read_rules
from loadgate.functions import lineage
from loadgate.functions.formats import TIME, UUID
from loadgate.functions.sqltext import literal
from loadgate.operators.routing import with_schema
from loadgate.operators.rules import RuleBook
from loadgate.operators.staging import Staged, clean_cells, stage_table
from loadgate.operators.target import Target, with_lineage_column
from loadgate.plans.importer import Importer
from loadgate.session import configure_session, parallel_map, run_in_parallel
from loadgate.sources.archive import file_uploads, restore_files
from loadgate.sources.delimited import read_files
from loadgate.sources.tables import ParquetTables
from loadgate.sources.warehouse import Snapshot, Transaction, Warehouse
from loadgate.sources.workspace import Workspace, new_checkpoint_path

TREES = Layer("trees", "tree_id", "POINT")
INSPECTIONS = Layer(
    "inspections",
    "inspection_id",
    formats={"inspection_uuid": UUID, "start_time": TIME},
)
FOOTWAYS = Layer("footways", "footway_id", "LINESTRING")
GARDENS = Layer("gardens", "garden_id", "MULTIPOLYGON")
LAYERS = (TREES, INSPECTIONS, FOOTWAYS, GARDENS)
CATALOG = Catalog(LAYERS, lookups=("genera",))

TREE_KEY = ("genus", "tree_code")
TREE_COLUMNS = (
    "id_csv",
    "tree_code",
    "genus",
    "leaf_type",
    "height",
    "longitude",
    "latitude",
    "wkt",
)
LEAF_TYPES = ("broad", "frond", "needle", "scale")
CENSUS_SCOPES = ("town/census", "county/census")
RULE_TABLES = ("field_rules", "trial_rules")
STAGED_TABLES = ("staged_trees", "staged_inspections", "staged_shapes")


class Register:
    """Access to the register's tables in one folder. Each table is loaded lazily."""

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog = CATALOG):
        self.spark = configure_session(spark)
        self.layers = catalog.layers
        layer_keys = [layer.key for layer in catalog.layers]
        self.targets = ParquetTables(spark, folder, layer_keys, catalog.paths)
        self.lookups = ParquetTables(spark, folder, catalog.lookups, catalog.paths)
        input_tables = ("uploads", "upload_lines", "loose_cells", "destinations")
        self.tables = ParquetTables(
            spark, folder, (*input_tables, *RULE_TABLES, *STAGED_TABLES)
        )

    @property
    def uploads(self) -> DataFrame:
        return self.tables["uploads"]

    @property
    def lines(self) -> DataFrame:
        return self.tables["upload_lines"]

    @cached_property
    def routes(self) -> Configuration:
        """The configuration without its rules, for jobs that only need destinations."""
        return Configuration(read_destinations(self.tables["destinations"]))

    @cached_property
    def config(self) -> Configuration:
        destinations, rules = run_in_parallel(
            self.spark,
            lambda: read_destinations(self.tables["destinations"]),
            lambda: read_rules(self.tables["field_rules"]),
        )
        return Configuration(destinations, rules)

    @cached_property
    def book(self) -> RuleBook:
        return RuleBook(self.spark, self.lookups, self.targets)

    def target(self, layer: Layer) -> Target:
        return Target(layer, self.targets[layer.key])

    def clean(self, staged_table: str) -> DataFrame:
        """Return a staged table with its cell values cleaned."""
        return clean_cells(self.tables[staged_table])

    def stage(
        self, table: str, config: Configuration, workspace: Workspace
    ) -> tuple[DataFrame, Staged]:
        return stage_table(self.tables[table], self.uploads, config, workspace)

    def file_uploads(self, layer: Layer | None = None, *scopes: str) -> DataFrame:
        """Return file uploads, optionally filtered by layer and by scopes such as town/census."""
        uploads = with_schema(self.uploads)
        if layer:
            uploads = uploads.filter(f"table_schema = {literal(layer.schema)}")
            uploads = uploads.filter(f"table_name = {literal(layer.name)}")
        if scopes:
            predicates = (
                "repository = {} AND project = {}".format(
                    *map(literal, scope.split("/"))
                )
                for scope in scopes
            )
            uploads = uploads.filter(" OR ".join(predicates))
        return file_uploads(uploads, self.lines)

    def open_files(
        self, uploads: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Restore ``file_uploads`` to a folder and read it. Returns the file chunks and uploads."""
        uploads = workspace.save(uploads, "uploads")
        with Workspace(self.spark) as scratch:
            folder = scratch.folder("files")
            restore_files(uploads, self.lines, folder)
            return read_files(folder, workspace), uploads

    def output(self, path: str | None) -> str:
        """Return the job's output folder, defaulting to a new checkpoint path."""
        return path or new_checkpoint_path(self.spark, "output")

    def warehouse(self, output: str | None, *layers: Layer) -> Warehouse:
        """Open the warehouse in ``output``, seeding missing layers from the register's tables."""

        def seed_layers(transaction: Transaction) -> None:
            missing = [layer.key for layer in layers if layer.key not in transaction]
            parallel_map(
                self.spark,
                lambda name: transaction.adopt(name, self.targets.path(name)),
                missing,
            )

        warehouse = Warehouse(self.spark, self.output(output))
        warehouse.change(seed_layers)
        return warehouse

    def importer(self, output: str | None, *selected: Layer) -> Importer:
        """Build an importer for all layers, or the selected ones plus any their rules may read."""
        layers = self.layers
        if selected:
            tables = {layer.table for layer in selected}
            rules = (rule for rule in self.config.rules if rule.table in tables)
            rule_sql = " ".join(
                f"{rule.rule_condition} {rule.join_table}" for rule in rules
            ).lower()
            layers = [
                layer
                for layer in layers
                if layer in selected or layer.name.lower() in rule_sql
            ]
        return Importer(self.warehouse(output, *layers), self.config, layers, self.book)

    def stored_id(self, layer: Layer, key: str) -> str:
        """Build SQL that returns the primary key for rows already in the register, else null."""
        max_id = (
            self.targets[layer.key].selectExpr(f"max({layer.primary_key})").first()[0]
        )
        return f"if({'false' if max_id is None else f'{key} <= {max_id}'}, {key}, NULL)"

    def with_last_write(self, snapshot: Snapshot, layer: Layer) -> DataFrame:
        """Return a warehouse table with import metadata derived from its lineage and keys.

        ``upload_id`` and ``import_action`` identify a row's last write by this warehouse, if any.
        ``stored_id`` is its primary key if the row was already in the register.
        """
        lineage_expr = f"if(contains({lineage.COLUMN}, {literal(snapshot.series)}), {lineage.parse()}, NULL)"
        return (
            with_lineage_column(snapshot[layer.key])
            .selectExpr("*", f"{lineage_expr} AS lineage")
            .selectExpr(
                "*",
                f"{self.stored_id(layer, layer.primary_key)} AS stored_id",
                f"{lineage.extract_upload_id('lineage.import_temp_table', snapshot.series)} AS upload_id",
                "lineage.action AS import_action",
            )
        )

    def trees_after(self, snapshot: Snapshot) -> DataFrame:
        """Return the snapshot's trees with flattened coordinates and last-write metadata."""
        return self.with_last_write(snapshot, TREES).select(
            "stored_id",
            "tree_code",
            "genus",
            "leaf_type",
            "height",
            "geom.x",
            "geom.y",
            "planted_year",
            "upload_id",
            "import_action",
        )
