-- (genus, family) pairs numbered from 1 by first-seen line, with the family id.
WITH {merged}
SELECT gen.Genus_ID, gen.Genus_Name, fam.Family_ID FROM gen JOIN fam ON gen.Family_Name = fam.Family_Name
