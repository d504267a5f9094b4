"""DuckDB SQL for the recovery drill's expected row counts."""

from hireloom.plans.load_sql import SINGLE_BATCH_FEED, build_load_ctes
from hireloom.schemas import WAREHOUSE_SCHEMAS

ROW_COUNTS_PER_RUN = build_load_ctes(SINGLE_BATCH_FEED) + " UNION ALL ".join(f"""
    SELECT 'stopped' AS run, '{table}' AS table_name, count(*) AS row_count FROM {table}
    UNION ALL SELECT 'restarted', '{table}', count(*) FROM final_{table}
    UNION ALL SELECT 'repeated', '{table}', count(*) + {int(table == "load_log")} FROM final_{table}
    """ for table in WAREHOUSE_SCHEMAS)
