"""Cluster stored coordinates into geographic segments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, lit, rint

from starloom.functions.geo import vector_to_lat_lon, unit_vector
from starloom.operators import kmeans
from starloom.operators.places import filter_valid_coordinates
from starloom.runtime import cached
from starloom.sources.tables import VersionedTable, literal_df

# Points are rounded to integer coordinates on a sphere of this radius. One unit is about 40 cm on the ground.
_COORDINATE_SCALE = 2**24
_SCHEMA = {
    "segment": "int",
    **{f"anchor_{axis}": "double" for axis in kmeans.AXES},
    **{f"mean_{axis}": "double" for axis in kmeans.AXES},
    "segment_size": "bigint",
}
_CENTROID_SCHEMA = {"centre_latitude": "double", "centre_longitude": "double"}


def _to_cartesian_points(locations: DataFrame) -> DataFrame:
    vector = unit_vector("latitude", "longitude")
    scaled_cols = (
        rint(coord * _COORDINATE_SCALE).cast("bigint").alias(axis)
        for axis, coord in vector.items()
    )
    return filter_valid_coordinates(locations).select("location_id", *scaled_cols)


class GeoSegments:
    """Spherical k-means segmentation, so locations on either side of the date line can share a segment."""

    def __init__(self, spark: SparkSession, path: str):
        self._centres = VersionedTable(spark, path, {**_SCHEMA, **_CENTROID_SCHEMA})

    def learn(self, locations: DataFrame, segments: int = 20) -> None:
        """Fit and save at most `segments` clusters, using all locations with valid coordinates."""
        with cached(_to_cartesian_points(locations).drop("location_id")) as points:
            clusters = kmeans.fit(points, segments)
        rows = [
            (index, *cluster.anchor, *cluster.mean, cluster.size)
            for index, cluster in enumerate(clusters)
        ]
        latitude, longitude = vector_to_lat_lon("mean_x", "mean_y", "mean_z")
        centroids = literal_df(locations.sparkSession, rows, _SCHEMA)
        self._centres.replace(
            centroids.withColumns(
                {"centre_latitude": latitude, "centre_longitude": longitude}
            )
        )

    def assign(self, locations: DataFrame) -> DataFrame:
        """Return each location with valid coordinates, with its saved segment's id, centroid and size at fit time."""
        centroids = sorted(self._centres.read().collect())
        anchors = [
            (centroid.anchor_x, centroid.anchor_y, centroid.anchor_z)
            for centroid in centroids
        ]

        def lookup_field(name: str) -> Column:
            values = lit([centroid[name] for centroid in centroids]).cast(
                f"array<{self._centres.schema[name]}>"
            )
            return get(values, "segment").alias(name)

        assigned = _to_cartesian_points(locations).withColumn(
            "segment", kmeans.nearest_centroid(anchors)
        )
        return assigned.select(
            "location_id",
            "segment",
            *map(lookup_field, [*_CENTROID_SCHEMA, "segment_size"]),
        )
