"""Jobs that keep results current while source files arrive."""
