"""Batch jobs that write data: imports, exports, report publishing and table maintenance."""
