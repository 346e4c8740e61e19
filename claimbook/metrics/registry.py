"""Look up, register and persist metric views by name."""

from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from claimbook.layers.access import Layers
from claimbook.metrics.definition import MetricError, ViewDefinition
from claimbook.metrics.view import MetricView
from claimbook.sources.files import Folder
from claimbook.sources.publishing import Publication

BUILT_IN_VIEWS = {name: ViewDefinition.built_in(name) for name in ("finance", "claims")}

_FOLDER, _FILE = "metric_views", "view.yaml"

# Session-scoped view definitions, keyed by session, location and view name.
_SESSION_VIEWS: WeakKeyDictionary[
    SparkSession, dict[str, dict[str, ViewDefinition]]
] = WeakKeyDictionary()


class MetricRegistry:
    """Registry of the metric views over the data at a location.

    Names resolve to session-scoped views first, then views persisted at the location, then built-in views.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._registered = _SESSION_VIEWS.setdefault(spark, {}).setdefault(
            self._location, {}
        )

    def names(self) -> list[str]:
        """Return the sorted names of all available views."""
        return sorted(
            {
                *self._registered,
                *Folder(self._spark, f"{self._location}/{_FOLDER}").names(),
                *BUILT_IN_VIEWS,
            }
        )

    def view(self, name: str) -> MetricView:
        """Return the named view, or raise `MetricError` if it does not exist."""
        definition = (
            self._registered.get(name) or self._stored(name) or BUILT_IN_VIEWS.get(name)
        )
        if definition is None:
            raise MetricError(f"There is no metric view {name} at {self._location}")
        return MetricView(definition, Layers(self._spark, self._location).table)

    def register(self, definition: ViewDefinition) -> MetricView:
        """Create or replace a view for all readers of this location in the current session."""
        self._registered[definition.name] = definition
        return MetricView(definition, Layers(self._spark, self._location).table)

    def store(self, name: str, yaml_text: str) -> MetricView:
        """Create or replace a persistent view for all sessions, after validating that its expressions resolve."""
        view = MetricView(
            ViewDefinition.from_yaml(name, yaml_text),
            Layers(self._spark, self._location).table,
        )
        view.query(view.dimension_names, view.measure_names)
        self._publication(name).replace(
            lambda folder: Folder(self._spark, folder).write_new_text(_FILE, yaml_text)
        )
        self._registered.pop(name, None)
        return view

    def _publication(self, name: str) -> Publication:
        return Publication(self._spark, f"{self._location}/{_FOLDER}/{name}")

    def _stored(self, name: str) -> ViewDefinition | None:
        publication = self._publication(name)
        if publication.count() == 0:
            return None
        return ViewDefinition.from_yaml(
            name, Folder(self._spark, publication.current_folder()).read_text(_FILE)
        )
