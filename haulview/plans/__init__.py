"""The freight data model: denormalizes source tables into one wide row per request."""
