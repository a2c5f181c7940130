SELECT * EXCLUDE (abc_class, xyz_class) FROM {{bridge_gaps}}
