"""Query cost utilities: size estimates before execution, and scan and spill metrics afterwards."""
