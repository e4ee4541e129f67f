"""Jobs of ``(spark, base_dir)``: read the input tables of ``base_dir`` and compose operators."""
