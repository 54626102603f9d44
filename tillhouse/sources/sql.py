"""DuckDB SQL equivalents of ``queries`` over the same tables, used as an independent check."""

DATABASE_APPEND_AND_READ = (
    "SELECT order_detail_id, order_id, total_price FROM db_order_details"
)
