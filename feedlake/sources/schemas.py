"""Schema evolution rules for table loads."""

from pyspark.sql.types import DataType, NullType, StructField, StructType

# Lossless type widening chains, ordered from narrowest to widest.
_WIDENINGS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def get_added_columns(stored: StructType, incoming: StructType) -> list[StructField]:
    """Return the incoming columns missing from the table. Names are case-insensitive, as in Spark.

    Raises TypeError if an existing column's values cannot be losslessly cast to the stored type.
    """
    stored_types = {field.name.lower(): field.dataType for field in stored}
    for field in incoming:
        target_type = stored_types.get(field.name.lower(), field.dataType)
        if not _can_upcast(target_type, field.dataType):
            type_names = target_type.simpleString(), field.dataType.simpleString()
            raise TypeError(
                f"column {field.name} is stored as {type_names[0]}, but comes as {type_names[1]}"
            )
    return [
        field
        for field in incoming.toNullable()
        if field.name.lower() not in stored_types
    ]


def _can_upcast(stored: DataType, incoming: DataType) -> bool:
    target = stored.simpleString()
    source = incoming.simpleString()
    is_widening = any(
        target in chain and source in chain[: chain.index(target)]
        for chain in _WIDENINGS
    )
    return target == source or is_widening or incoming == NullType()
