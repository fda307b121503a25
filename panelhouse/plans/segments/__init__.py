"""Jobs that cluster countries into segments and label the segment best suited to a product launch."""
