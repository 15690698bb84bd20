"""Ad hoc filtering and pivoting of the marts."""
