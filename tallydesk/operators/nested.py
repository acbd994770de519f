"""Parse JSON strings and flatten them into rows and columns."""

from collections.abc import Iterable, Iterator
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    inline,
    lit,
    parse_json,
    posexplode_outer,
    regexp_replace,
    schema_of_variant_agg,
    struct,
    to_json,
    to_variant_object,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, NullType, StructType, VariantType

from tallydesk.functions.json_values import is_json_object, preserve_number_literals
from tallydesk.functions.text import deduplicate_column_names
from tallydesk.operators.json_paths import ELEMENT, key_paths
from tallydesk.operators.keyed_objects import WILDCARD_KEY, merge_keyed_paths
from tallydesk.sources.folders import materialize

# Objects with more distinct keys than this are treated as maps instead of being flattened into columns.
MAX_FIELDS = 1000

# Spark prints inferred objects as OBJECT<...>, but DDL requires STRUCT<...>. Quoted keys are skipped.
_NEXT_OBJECT_PATTERN = r"\G((?:(?!OBJECT<)[^`]|`[^`]*+`)*+)OBJECT<"

# The only field of the placeholder object that replaces a map during schema inference.
_MAP_FIELD = "\uffff*"

# The key path to a JSON value.
Path = tuple[str, ...]
# The path to a column or a map. Map paths end in None.
_PathSteps = list[str | None]
# A field awaiting type inference: its path, its value and whether it can be dropped if always null.
_UntypedField = tuple[Path, Column, bool]


def with_parsed_json(
    df: DataFrame, json_column: str, exact_numbers: bool = False
) -> DataFrame:
    """Parse ``json_column`` once into ``document``, which is null unless the input is exactly one valid JSON value.

    Duplicate keys are valid JSON, and the last value is used. Spark only accepts them with a
    session setting, which this function enables and does not restore. Spark's parser rejects
    documents nested 1,000 levels deep, so those are also null.

    Args:
        exact_numbers: Preserve number literals such as ``12.50`` for string output.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores trailing content after a complete value. Wrap the input in an array followed by
    # its own hash: it is a single complete value if and only if that hash is parsed as the second element.
    sentinel_hash = xxhash64(json_column)
    wrapped = try_parse_json(
        concat(lit("["), json_column, lit(","), sentinel_hash, lit("]"))
    )
    is_valid = try_variant_get("_wrapped", "$[1]", "bigint") == sentinel_hash
    document = when(is_valid, try_variant_get("_wrapped", "$[0]", "variant"))
    if exact_numbers:
        document = preserve_number_literals(when(is_valid, col(json_column)), document)
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, _wrapped=wrapped), document=document
    ).drop("_wrapped")


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so downstream filters cannot inline and re-evaluate them."""
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def explode_objects(
    df: DataFrame,
    elements: Column,
    position_column: str,
    object_column: str,
    schema: str | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Explode an array of JSON values into one row per object. Other elements are skipped but still occupy an index.

    Args:
        schema: The struct type to cast the objects to. If omitted, they remain ``variant``.
        keep: A condition selecting rows without elements to retain, with a null position.
    """
    exploded = df.select(
        "*", posexplode_outer(elements).alias(position_column, object_column)
    )
    objects = exploded.filter(
        is_json_object(object_column)
        if keep is None
        else is_json_object(object_column) | keep
    )
    return (
        objects.withColumn(object_column, try_variant_get(object_column, "$", schema))
        if schema
        else objects
    )


def flatten_objects(
    df: DataFrame, column: str, max_keys: int = MAX_FIELDS
) -> DataFrame:
    """Replace a column of JSON objects with one typed column per leaf, named by its dotted path.

    Types are inferred from all rows. Arrays are not flattened, and mixed-type leaves become strings. If a path holds
    objects in only some rows, those are flattened and its other values go in a column named after the path itself.

    Objects with more than ``max_keys`` distinct keys in total, such as those keyed by id, become maps with text or
    JSON values, so their keys stay out of the schema. Outside arrays, the map is a column named ``<path>.*``.
    Inside arrays, it replaces the object in the element type, and sibling fields keep their types.
    """
    passthrough_columns = df.drop(column).columns
    paths = _collect_column_paths(df, column, max_keys)
    paths_outside_arrays = {
        tuple(takewhile(lambda step: step != ELEMENT, path)) for path in paths
    }
    maps, untyped_fields = _extract_maps(
        col(column), list(map(list, paths_outside_arrays))
    )
    df, leaves = _resolve_typed_leaves(
        df, untyped_fields, [path for path in paths if ELEMENT in path]
    )
    columns_by_path = dict(sorted((leaves | maps).items()))
    names = deduplicate_column_names(
        map(".".join, columns_by_path), passthrough_columns
    )
    return df.select(
        *passthrough_columns,
        *[value.alias(name) for value, name in zip(columns_by_path.values(), names)],
    )


def _collect_column_paths(
    df: DataFrame, column: str, max_keys: int
) -> list[_PathSteps]:
    """Collect the paths of all outermost maps and all other output columns."""
    leaf_paths = key_paths(df.select(to_json(column).alias("text")), "text")
    merged = merge_keyed_paths(materialize(leaf_paths.distinct()), max_keys)
    first_map_pos = array_position(
        transform("path", lambda key: key.isNull()), True
    ).cast("int")
    first_array_pos = array_position(array_append("path", ELEMENT), ELEMENT).cast("int")
    path = F.slice(
        "path", 1, when(first_map_pos > 0, first_map_pos).otherwise(first_array_pos - 1)
    )
    return [keys for (keys,) in merged.rows.select(path).distinct().collect()]


def _relative_paths(keys: Path, paths: list[_PathSteps]) -> list[_PathSteps]:
    return [path[len(keys) :] for path in paths if tuple(path[: len(keys)]) == keys]


def _replace_maps_with_placeholders(
    value: Column, map_paths: list[_PathSteps]
) -> Column:
    """Replace every map in a JSON value with a placeholder object containing only `_MAP_FIELD`."""

    def replace_in_entry(key: Column, child: Column) -> Column:
        new_child = child
        for step in {path[0] for path in map_paths} - {ELEMENT}:
            new_child = when(
                key == step,
                _replace_maps_with_placeholders(
                    child, _relative_paths((step,), map_paths)
                ),
            ).otherwise(new_child)
        return new_child

    result = value
    element_paths = _relative_paths((ELEMENT,), map_paths)
    if element_paths:
        elements = try_variant_get(value, "$", "array<variant>")
        new_elements = transform(
            elements,
            lambda element: _replace_maps_with_placeholders(element, element_paths),
        )
        result = coalesce(to_variant_object(new_elements), result)
    if [None] in map_paths:
        return when(
            is_json_object(value), parse_json(lit(f'{{"{_MAP_FIELD}": 0}}'))
        ).otherwise(result)
    if len(map_paths) > len(element_paths):
        entries = transform_values(
            try_variant_get(value, "$", "map<string, variant>"), replace_in_entry
        )
        return coalesce(to_variant_object(entries), result)
    return result


def _extract_maps(
    objects: Column, paths: list[_PathSteps]
) -> tuple[dict[Path, Column], list[_UntypedField]]:
    """Unnest objects only as deep as needed to extract their maps. Return the maps and the remaining untyped fields."""
    maps = {}
    untyped_fields = []
    stack = [((), objects, paths)]
    while stack:
        keys, value, remaining_paths = stack.pop()
        if [None] in remaining_paths:
            maps[(*keys, WILDCARD_KEY)] = try_variant_get(
                value, "$", "map<string, string>"
            )
        elif not any(None in path for path in remaining_paths):
            untyped_fields.append((keys, value, True))
        else:
            for key in {path[0] for path in remaining_paths if path}:
                child = try_variant_get(value, "$", _struct_ddl([key], ["variant"]))[
                    key
                ]
                child_paths = _relative_paths((key,), remaining_paths)
                stack.append(
                    ((*keys, key), when(is_json_object(child), child), child_paths)
                )
                untyped_fields.append(
                    (
                        (*keys, key),
                        when(~is_json_object(child), child),
                        [] not in child_paths or len(child_paths) > 1,
                    )
                )
    return maps, untyped_fields


def _resolve_typed_leaves(
    df: DataFrame, untyped_fields: list[_UntypedField], map_paths: list[_PathSteps]
) -> tuple[DataFrame, dict[Path, Column]]:
    """Return ``df`` with helper columns added, and the typed leaves that reference them, keyed by path.

    ``map_paths`` locates the maps inside arrays. Each pass splits mixed-type values into objects and
    non-objects, whose types are inferred separately in the next pass.
    """
    leaves = {}
    while untyped_fields:
        typed_columns, mixed_fields = {}, []
        masked_values = [
            _replace_maps_with_placeholders(value, _relative_paths(keys, map_paths))
            for keys, value, _ in untyped_fields
        ]
        for (keys, value, is_optional), inferred_type in zip(
            untyped_fields, _infer_types(df, masked_values)
        ):
            if isinstance(inferred_type, StructType):
                # Access fields by position, because JSON keys may differ only in case.
                name = f"_typed_{len(df.columns) + len(typed_columns)}"
                named_struct = try_variant_get(
                    value, "$", _object_type_ddl(inferred_type)
                )
                typed_columns[name] = named_struct.cast(
                    _object_type_ddl(inferred_type, numbered=True)
                )
                for path, leaf, leaf_type in _iter_leaves(
                    col(name), inferred_type, keys
                ):
                    if isinstance(leaf_type, VariantType):
                        mixed_fields += [
                            (
                                path,
                                when(is_json_object(leaf) == is_object, leaf),
                                is_object,
                            )
                            for is_object in (True, False)
                        ]
                    else:
                        leaves[path] = leaf
            elif not (is_optional and isinstance(inferred_type, NullType)):
                leaves[keys] = try_variant_get(
                    value, "$", _leaf_type_ddl(inferred_type)
                )
        df, untyped_fields = (
            with_columns_evaluated_once(df, **typed_columns) if typed_columns else df
        ), mixed_fields
    return df, leaves


def _infer_types(df: DataFrame, values: list[Column]) -> list[DataType]:
    """Infer the type of each JSON value across all rows in a single aggregation. Mixed types resolve to ``variant``."""
    ddl_columns = [
        regexp_replace(schema_of_variant_agg(value), _NEXT_OBJECT_PATTERN, "$1STRUCT<")
        for value in values
    ]
    return [DataType.fromDDL(ddl) for ddl in df.agg(*ddl_columns).first()]


def _object_type_ddl(data_type: DataType, numbered: bool = False) -> str:
    """Build a DDL type string that keeps mixed-type values outside arrays as ``variant`` for the next inference pass."""
    if isinstance(data_type, StructType):
        names = map(str, range(len(data_type))) if numbered else data_type.names
        return _struct_ddl(
            names, [_object_type_ddl(field.dataType, numbered) for field in data_type]
        )
    return (
        "variant" if isinstance(data_type, VariantType) else _leaf_type_ddl(data_type)
    )


def _leaf_type_ddl(data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        if data_type.names == [_MAP_FIELD]:
            return "map<string, string>"
        return _struct_ddl(
            data_type.names, [_leaf_type_ddl(field.dataType) for field in data_type]
        )
    if isinstance(data_type, ArrayType):
        return f"array<{_leaf_type_ddl(data_type.elementType)}>"
    return (
        "string"
        if isinstance(data_type, (NullType, VariantType))
        else data_type.simpleString()
    )


def _struct_ddl(names: Iterable[str], types: Iterable[str]) -> str:
    return (
        "struct<"
        + ", ".join(
            f"`{name.replace('`', '``')}`: {field_type}"
            for name, field_type in zip(names, types)
        )
        + ">"
    )


def _iter_leaves(
    value: Column, data_type: DataType, keys: Path
) -> Iterator[tuple[Path, Column, DataType]]:
    if isinstance(data_type, StructType):
        for index, field in enumerate(data_type):
            yield from _iter_leaves(
                value[str(index)], field.dataType, (*keys, field.name)
            )
    else:
        yield keys, value, data_type
