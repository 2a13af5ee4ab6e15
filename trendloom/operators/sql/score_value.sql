sign(list_dot_product(@hit_counts, [1, -1, 1, -1]))::INT
