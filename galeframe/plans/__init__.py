"""The wind-farm jobs, composed from the operators. They take conformed tables and return DataFrames."""
