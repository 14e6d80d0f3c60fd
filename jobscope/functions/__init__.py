"""Column expressions shared by the operators. All are built-in Spark SQL
functions, so they run inside whole-stage code generation."""

from jobscope.functions.values import parse_value, node_id_of, is_compute_node
from jobscope.functions.timeutil import (
    local_to_instant, instant_to_local, local_date, local_midnight, millis_to_ts,
)
from jobscope.functions.hosts import expand_host_list
from jobscope.functions.draws import uniform, normal, normal_vector
