"""Column expressions for HTML parsing, cell type conversion, local times, messages and versions."""
