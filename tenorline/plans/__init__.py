"""Jobs and reports, organized by domain. Each domain's ``queries`` module runs them on a directory of raw tables."""
